-- uses: prepared_categories, labelled_rows
SELECT
    *,
    product(1 - bajas / en_riesgo) OVER (PARTITION BY nombre_plan ORDER BY duracion)
        AS supervivencia
FROM (
    SELECT DISTINCT
        nombre_plan,
        duracion,
        count(*) FILTER (label = 1) OVER (PARTITION BY nombre_plan, duracion) AS bajas,
        count(*) OVER (PARTITION BY nombre_plan ORDER BY duracion DESC) AS en_riesgo
    FROM labelled_rows
    JOIN prepared_categories USING (fila)
    JOIN prepared_numbers USING (fila)
    WHERE duracion > 0
)
WHERE bajas > 0
