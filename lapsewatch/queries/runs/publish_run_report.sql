-- uses: labelled_rows
SELECT
    codigo_programa,
    count(*) AS entradas,
    DATE '2024-01-15' AS run_date,
    (sum(count(*)) OVER ())::BIGINT AS total_entradas,
    count(*) OVER () AS total_programas,
    (
        SELECT round_even(100 * sum((label = prediction)::INTEGER) / count(*), 0)::INTEGER
        FROM labelled_rows
    ) AS tasa
FROM prepared_features
JOIN labelled_rows USING (fila)
WHERE label = 0 AND prediction = 1 AND codigo_programa IS NOT NULL
GROUP BY codigo_programa
