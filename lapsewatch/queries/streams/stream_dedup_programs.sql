-- uses: kept_export
SELECT codigo_programa, estado_actual, fila, fecha_solicitud, tipo_programa, copias
FROM kept_export
