-- uses: program_tenure
SELECT
    q_personas,
    q_mascotas,
    count(*) AS filas,
    avg(valor_cuota_1) AS mean_valor_cuota_1,
    avg(valor_ultima_cuota) AS mean_valor_ultima_cuota,
    avg(dias) AS mean_dias,
    count(*) FILTER (valor_cuota_1 IS NULL) AS sin_cuota,
    count(*) FILTER (dias IS NULL OR dias <= 0) AS sin_duracion
FROM clean_programs
JOIN program_tenure USING (fila)
GROUP BY q_personas, q_mascotas
