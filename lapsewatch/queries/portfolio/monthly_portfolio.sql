-- uses: lifetimes
WITH months AS (
    SELECT
        mes,
        (SELECT count(*) FROM lifetimes WHERE started = mes) AS altas,
        (SELECT count(*) FROM lifetimes WHERE ended = mes) AS bajas
    FROM (
        SELECT unnest(generate_series(min(started), max(started), INTERVAL 1 MONTH))::DATE AS mes
        FROM lifetimes
    )
)
SELECT *, bajas / nullif(lag(vigentes, 1, 0) OVER (ORDER BY mes) + altas, 0) AS tasa_bajas
FROM (SELECT *, (sum(altas - bajas) OVER (ORDER BY mes))::BIGINT AS vigentes FROM months)
