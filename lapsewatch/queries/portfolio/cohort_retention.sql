-- uses: lifetimes
SELECT
    started AS cohorte,
    meses,
    count(*) AS programas,
    count(*) FILTER (ended IS NULL OR date_diff('month', started, ended) > meses) AS retenidos,
    retenidos / programas AS retencion
FROM (
    SELECT *, unnest(generate_series(0, date_diff('month', started, latest)))::INTEGER AS meses
    FROM (SELECT *, max(started) OVER () AS latest FROM lifetimes)
)
GROUP BY started, meses
