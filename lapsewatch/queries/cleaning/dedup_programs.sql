-- uses: kept_export
SELECT codigo_programa, estado_actual, fila, fecha_solicitud, valor_ultima_cuota, copias
FROM kept_export
