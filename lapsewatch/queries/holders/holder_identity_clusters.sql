WITH RECURSIVE identifiers AS (
    SELECT
        fila,
        'name ' || nullif(tomador, '') AS name,
        if(regexp_matches(documento_cliente, '^$|C|M'), NULL, 'document ' || documento_cliente)
            AS document
    FROM program_export
),
links AS (
    SELECT name AS a, document AS b FROM identifiers UNION SELECT document, name FROM identifiers
),
reach (node, origin) AS (
    SELECT coalesce(name, document), min(fila) FROM identifiers GROUP BY ALL
    UNION
    SELECT b, origin FROM reach JOIN links ON a = node
),
members AS (
    SELECT fila, name, coalesce(origin, fila) AS grupo
    FROM identifiers
    LEFT JOIN (SELECT node, min(origin) AS origin FROM reach GROUP BY node)
        ON node = coalesce(name, document)
)
SELECT fila, grupo, count(*) OVER cluster AS filas, count(DISTINCT name) OVER cluster AS nombres
FROM members
WINDOW cluster AS (PARTITION BY grupo)
