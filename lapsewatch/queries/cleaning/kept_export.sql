SELECT *, count(*) OVER (PARTITION BY codigo_programa, estado_actual) AS copias
FROM program_export
QUALIFY row_number() OVER (
    PARTITION BY codigo_programa, estado_actual ORDER BY fecha_solicitud NULLS LAST, fila
) = 1
