SELECT
    date_trunc('week', try_cast(fecha_rescindido AS TIMESTAMP))::DATE AS semana,
    trim(string_split(estado_actual, '-')[2], ' ') AS motivo,
    count(DISTINCT codigo_programa) AS programas
FROM program_updates
WHERE codigo_programa IS NOT NULL
    AND trim(split_part(estado_actual, '-', 1), ' ') = 'Inactivo'
    AND regexp_full_match(fecha_rescindido, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
    AND fecha_rescindido NOT LIKE '0000%'
    AND semana IS NOT NULL
GROUP BY ALL
