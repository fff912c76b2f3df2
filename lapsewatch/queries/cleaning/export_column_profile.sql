WITH cells AS (
    SELECT 'program_export' AS tabla, * FROM (
        UNPIVOT (
            SELECT {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR}
            FROM (SELECT * EXCLUDE (fila) FROM program_export)
        ) ON COLUMNS(*) INTO NAME columna VALUE cell
    )
    UNION ALL
    SELECT 'member_roster', * FROM (
        UNPIVOT (
            SELECT {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} FROM member_roster
        ) ON COLUMNS(*) INTO NAME columna VALUE cell
    )
)
SELECT
    tabla,
    columna,
    count(*) AS filas,
    count(*) - count(content) AS nulos,
    count(*) FILTER (trim(content, ' ') = '') AS vacios,
    count(DISTINCT content) AS distintos,
    max(length(content)) FILTER (cell.kind = 'VARCHAR') AS largo_max
FROM (SELECT *, if(cell.kind = 'DOUBLE', nullif(cell.text, 'nan'), cell.text) AS content FROM cells)
GROUP BY tabla, columna
