-- uses: cleaned_texts
SELECT
    columna,
    valor,
    limpio,
    count(*) AS filas,
    count(*) OVER (PARTITION BY columna, limpio) AS variantes
FROM (
    SELECT 'localidad_venta' AS columna, localidad_venta AS valor FROM program_export
    UNION ALL SELECT 'plan_exequial', plan_exequial FROM member_roster
    UNION ALL SELECT 'profesion_tomador', profesion_tomador FROM member_roster
    UNION ALL SELECT 'profesion_inscrito', profesion_inscrito FROM member_roster
    UNION ALL SELECT 'parentesco', parentesco FROM member_roster
)
JOIN cleaned_texts ON raw = valor
GROUP BY columna, valor, limpio
