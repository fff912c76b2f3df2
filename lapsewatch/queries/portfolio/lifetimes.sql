-- uses: clean_programs
SELECT
    date_trunc('month', min(fecha_solicitud))::DATE AS started,
    CASE WHEN count(fecha_rescindido) > 0
        THEN greatest(started, date_trunc('month', max(fecha_rescindido))::DATE)
    END AS ended
FROM clean_programs
WHERE codigo_programa IS NOT NULL AND fecha_solicitud IS NOT NULL
GROUP BY codigo_programa
