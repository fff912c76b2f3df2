-- uses: invoice_features, attempt_features
WITH programs AS (SELECT DISTINCT codigo_programa FROM invoice_features),
further AS (
    SELECT DISTINCT
        comentario,
        regexp_extract_all(translate(lower(comentario), 'áéíóúüñ', 'aeiouun'), '[a-z0-9]+') AS runs,
        array_to_string(['comentario'] || runs || [sha256(comentario)[:8]], '_') AS columna
    FROM attempt_features
    WHERE feature = comentario
),
listed AS (
    SELECT
        codigo_programa,
        list(
            {'columna': columna, 'comentario': comentario, 'gestiones': coalesce(gestiones, 0)}
            ORDER BY columna
        ) AS otras
    FROM (FROM programs, further)
    LEFT JOIN attempt_features USING (codigo_programa, comentario)
    GROUP BY codigo_programa
)
SELECT
    codigo_programa,
    coalesce(max(gestiones) FILTER (feature = 'gestion_exitosa'), 0) AS gestion_exitosa,
    coalesce(max(gestiones) FILTER (feature = 'gestion_no_exitoso'), 0) AS gestion_no_exitoso,
    coalesce(max(gestiones) FILTER (feature = 'gestion_no_ejecutada'), 0) AS gestion_no_ejecutada,
    coalesce(max(gestiones) FILTER (feature = 'gestion_cambio_cuotas'), 0) AS gestion_cambio_cuotas,
    coalesce(any_value(otras), []) AS otras
FROM programs
LEFT JOIN (FROM attempt_features WHERE feature <> comentario) USING (codigo_programa)
LEFT JOIN listed USING (codigo_programa)
GROUP BY codigo_programa
