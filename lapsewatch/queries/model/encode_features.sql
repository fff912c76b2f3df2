-- uses: prepared_categories, labelled_rows
SELECT fila, label, codes.* EXCLUDE (fila), prepared_numbers.* EXCLUDE (fila)
FROM (
    SELECT fila, (dense_rank() OVER (ORDER BY encode(COLUMNS(* EXCLUDE (fila)))) - 1)::INTEGER
    FROM prepared_categories
) AS codes
JOIN prepared_numbers USING (fila)
LEFT JOIN labelled_rows USING (fila)
