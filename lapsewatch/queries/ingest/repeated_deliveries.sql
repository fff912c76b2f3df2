SELECT tabla, file_name, min(file_name) OVER copies AS original, count(*) OVER copies AS copias
FROM (
    SELECT 'export_workbooks' AS tabla, file_name, file_bytes FROM export_workbooks
    UNION ALL SELECT 'roster_workbooks', file_name, file_bytes FROM roster_workbooks
    UNION ALL SELECT 'feature_files', file_name, encode(file_text) FROM feature_files
)
WINDOW copies AS (PARTITION BY tabla, file_bytes)
QUALIFY file_name <> original
