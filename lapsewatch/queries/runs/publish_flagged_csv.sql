-- uses: labelled_rows
SELECT texts.*, n.* EXCLUDE (fila), 1 AS results
FROM (
    SELECT
        fila,
        codigo_programa,
        nullif(COLUMNS(* EXCLUDE (
            fila, codigo_programa, edad, dia_pago_cuota, duracion, prom_perc_desc,
            gestion_exitosa, gestion_no_ejecutada, promedio_edad_inscritos
        )), '')
    FROM prepared_features
) AS texts
JOIN prepared_numbers AS n USING (fila)
JOIN labelled_rows USING (fila)
WHERE label = 0 AND prediction = 1
