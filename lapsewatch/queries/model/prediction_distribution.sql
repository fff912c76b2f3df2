-- uses: labelled_rows
WITH classes AS (
    SELECT
        clase,
        (SELECT count(*) FROM labelled_rows) AS total,
        (SELECT count(*) FROM labelled_rows WHERE prediction = code) AS conteo,
        (SELECT count(*) FROM labelled_rows WHERE label = code) AS soporte,
        (SELECT count(*) FROM labelled_rows WHERE label = code AND prediction = code) AS hits
    FROM (VALUES ('Activo', 0), ('Inactivo', 1)) AS names (clase, code)
)
SELECT
    clase,
    conteo,
    round_even(100 * conteo / nullif(total, 0), 0)::INTEGER AS porcentaje,
    soporte,
    hits / nullif(conteo, 0) AS class_precision,
    hits / nullif(soporte, 0) AS class_recall
FROM classes
