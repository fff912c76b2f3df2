-- The objects of each payload, or null unless it is a JSON array of nothing but objects.
SELECT
    fila,
    codigo_programa,
    columna,
    payload,
    if(list_filter(items, lambda item: json_type(item) IS DISTINCT FROM 'OBJECT') = [], items, NULL)
        AS objects
FROM (
    SELECT
        *,
        try(CASE WHEN json_type(payload) = 'ARRAY' THEN json_extract(payload, '$[*]') END) AS items
    FROM (
        SELECT fila, codigo_programa, 'cuotas' AS columna, cuotas AS payload FROM program_export
        UNION ALL
        SELECT fila, codigo_programa, 'gestiones_recaudo', gestiones_recaudo FROM program_export
    )
)
