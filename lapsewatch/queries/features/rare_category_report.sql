-- uses: commented_attempts, member_support
SELECT
    'comentario' AS familia,
    comentario AS categoria,
    count(*) AS filas,
    count(*) AS soporte,
    sum(count(*)) OVER () / 100 AS umbral,
    soporte >= umbral AS frecuente
FROM commented_attempts
GROUP BY comentario
UNION ALL
SELECT * FROM member_support
