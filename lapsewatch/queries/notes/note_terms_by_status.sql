-- uses: cleaned_texts
SELECT
    termino,
    count(DISTINCT nota_id) AS notas,
    count(DISTINCT codigo_programa) AS programas,
    count(DISTINCT codigo_programa)
        FILTER (trim(split_part(estado_actual, '-', 1), ' ') = 'Inactivo') AS inactivos,
    inactivos / programas AS tasa
FROM (
    SELECT nota_id, codigo_programa, unnest(string_split(limpio, ' ')) AS termino
    FROM program_notes
    JOIN cleaned_texts ON raw = texto
)
JOIN program_export USING (codigo_programa)
WHERE termino <> ''
GROUP BY termino
