SELECT
    fila,
    coalesce(COLUMNS(* EXCLUDE (
        fila, codigo_programa, estado, edad, dia_pago_cuota, duracion, prom_perc_desc,
        gestion_exitosa, gestion_no_ejecutada, promedio_edad_inscritos
    )), 'nan')
FROM prepared_features
