WITH exported AS (
    SELECT
        tomador,
        count(DISTINCT codigo_programa) AS programas,
        count(DISTINCT documento_cliente) FILTER (NOT regexp_matches(documento_cliente, '^$|C|M'))
            AS documentos
    FROM program_export
    GROUP BY tomador
),
enrolled AS (
    SELECT
        nombre_tomador AS tomador,
        count(*) AS inscritos,
        count(DISTINCT [plan_exequial, profesion_tomador]) AS planes
    FROM member_roster
    GROUP BY nombre_tomador
)
SELECT
    tomador,
    coalesce(COLUMNS(['programas', 'documentos', 'inscritos', 'planes']), 0),
    CASE
        WHEN enrolled.tomador IS NULL THEN 'export_only'
        WHEN exported.tomador IS NULL THEN 'roster_only'
        ELSE 'both'
    END AS enlace
FROM exported
FULL JOIN enrolled USING (tomador)
WHERE tomador IS NOT NULL
