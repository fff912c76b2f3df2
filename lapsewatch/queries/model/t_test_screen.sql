-- uses: labelled_rows
WITH measured AS (
    SELECT *, value - avg(value) OVER (PARTITION BY feature, label) AS residual
    FROM (
        SELECT * FROM prepared_numbers
        UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (fila))))
    )
    LEFT JOIN labelled_rows USING (fila)
)
SELECT
    feature,
    count(value) FILTER (label = 0) AS n_activo,
    count(value) FILTER (label = 1) AS n_inactivo,
    avg(value) FILTER (label = 0) AS mean_activo,
    avg(value) FILTER (label = 1) AS mean_inactivo,
    (mean_inactivo - mean_activo) / sqrt(
        nullif(sum(residual * residual) FILTER (label IS NOT NULL), 0)
        / (n_activo + n_inactivo - 2) * (1 / n_activo + 1 / n_inactivo)
    ) AS t
FROM measured
GROUP BY feature
