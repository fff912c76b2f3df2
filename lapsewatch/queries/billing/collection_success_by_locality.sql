-- uses: collection_attempts, first_rows, cleaned_texts
SELECT
    coalesce(limpio, 'nan') AS localidad,
    date_trunc('month', fecha_ideal)::DATE AS mes,
    count(*) AS gestiones,
    count(DISTINCT codigo_programa) AS programas,
    count(*) FILTER (comentario = 'Gestión de recaudo exitosa') AS exitosas,
    count(*) FILTER (comentario = 'Gestión no ejecutada para el día planeado') AS no_ejecutadas,
    exitosas / gestiones AS tasa_exito
FROM collection_attempts
JOIN first_rows USING (fila, codigo_programa)
LEFT JOIN cleaned_texts ON raw = localidad_venta
GROUP BY localidad, mes
