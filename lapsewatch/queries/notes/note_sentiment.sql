SELECT
    codigo_programa,
    count(*) AS notas,
    avg(if(isnan(neg), NULL, neg)) AS mean_neg,
    avg(if(isnan(pos), NULL, pos)) AS mean_pos,
    CASE
        WHEN abs(mean_neg - mean_pos) < 1e-9 THEN '0'
        WHEN mean_neg > mean_pos THEN '1'
        WHEN mean_pos > mean_neg THEN '2'
        ELSE '0'
    END AS sentimiento
FROM (SELECT DISTINCT * FROM program_notes)
WHERE codigo_programa IS NOT NULL
    AND fecha >= (SELECT max(fecha) FROM program_notes) - INTERVAL 300 DAYS
GROUP BY codigo_programa
