-- uses: collection_attempts, first_rows
SELECT
    comentario,
    count(*) AS gestiones,
    count(*) FILTER (dias_gestion < 0) AS anticipadas,
    avg(dias_gestion) AS media,
    min(dias_gestion) AS minimo,
    list(dias_gestion ORDER BY dias_gestion)[(count(*) + 1) // 2] AS mediana,
    list(dias_gestion ORDER BY dias_gestion)[(9 * count(*) + 9) // 10] AS p90,
    max(dias_gestion) AS maximo
FROM collection_attempts
SEMI JOIN first_rows USING (fila)
GROUP BY comentario
