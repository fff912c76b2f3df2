-- uses: all_exports
WITH sightings AS (
    SELECT codigo_programa, fecha_corte, estado_actual
    FROM all_exports
    QUALIFY row_number() OVER (PARTITION BY codigo_programa, fecha_corte ORDER BY fila DESC) = 1
),
starts AS (
    SELECT * FROM sightings
    WINDOW by_age AS (PARTITION BY codigo_programa ORDER BY fecha_corte NULLS FIRST)
    QUALIFY row_number() OVER by_age = 1
        OR estado_actual IS DISTINCT FROM lag(estado_actual) OVER by_age
)
SELECT
    codigo_programa,
    (row_number() OVER by_age)::INTEGER AS version,
    estado_actual,
    fecha_corte AS desde,
    lead(fecha_corte) OVER by_age AS hasta,
    hasta IS NULL AS vigente
FROM starts
WINDOW by_age AS (PARTITION BY codigo_programa ORDER BY fecha_corte NULLS FIRST)
