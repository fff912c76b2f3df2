-- uses: clean_programs
SELECT
    fila,
    codigo_programa,
    coalesce(c.valor_cuota_1, avg(c.valor_cuota_1) OVER size) AS valor_cuota_1,
    if(c.valor_cuota_1 IS NULL, avg(c.valor_ultima_cuota) OVER size, c.valor_ultima_cuota)
        AS valor_ultima_cuota,
    c.valor_cuota_1 IS NULL AS imputado
FROM clean_programs AS c
WHERE c.valor_cuota_1 IS NOT NULL OR (q_personas IS NOT NULL AND q_mascotas IS NOT NULL)
WINDOW size AS (PARTITION BY q_personas, q_mascotas)
