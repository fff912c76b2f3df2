-- uses: clean_programs
WITH taken AS (
    SELECT * FROM clean_programs WHERE id_tomador IS NOT NULL AND codigo_programa IS NOT NULL
)
SELECT
    ended.fila,
    ended.codigo_programa,
    ended.id_tomador,
    later.codigo_programa AS nuevo_programa,
    (epoch_us(later.fecha_solicitud) - epoch_us(ended.fecha_rescindido)) // 86400000000 AS dias
FROM taken AS ended
LEFT JOIN taken AS later
    ON later.id_tomador = ended.id_tomador
    AND later.codigo_programa <> ended.codigo_programa
    AND later.fecha_solicitud > ended.fecha_rescindido
WHERE ended.estado = 'Inactivo' AND ended.fecha_rescindido IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ended.fila ORDER BY later.fecha_solicitud, later.fila) = 1
