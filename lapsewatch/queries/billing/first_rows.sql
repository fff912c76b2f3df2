SELECT * FROM program_export
WHERE codigo_programa IS NOT NULL
QUALIFY fila = min(fila) OVER (PARTITION BY codigo_programa)
