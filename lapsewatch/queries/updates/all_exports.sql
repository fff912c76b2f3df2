SELECT *
FROM (SELECT * FROM program_export UNION ALL BY NAME SELECT * FROM program_updates)
WHERE codigo_programa IS NOT NULL
