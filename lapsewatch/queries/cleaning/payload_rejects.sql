-- uses: payloads
SELECT
    columna,
    CASE
        WHEN payload IS NULL THEN 'missing'
        WHEN len(objects) = 0 THEN 'empty'
        WHEN len(objects) > 0 THEN 'ok'
        ELSE 'rejected'
    END AS resultado,
    count(*) AS filas,
    coalesce(sum(len(objects)), 0)::BIGINT AS elementos
FROM payloads
GROUP BY ALL
