SELECT fila, if(isnan(COLUMNS(* EXCLUDE (fila))), NULL, COLUMNS(* EXCLUDE (fila)))
FROM (
    SELECT
        fila, edad, dia_pago_cuota, duracion, prom_perc_desc,
        gestion_exitosa, gestion_no_ejecutada, promedio_edad_inscritos
    FROM prepared_features
)
