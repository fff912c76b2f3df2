-- uses: kept_export
SELECT tipo_programa, count(*) AS filas
FROM kept_export
WHERE tipo_programa IN ('Empresarial', 'Familiar')
GROUP BY tipo_programa
