SELECT fila, try_cast(fecha_rescindido AS TIMESTAMP) AS rescindido
FROM program_export
WHERE regexp_full_match(fecha_rescindido, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
    AND fecha_rescindido NOT LIKE '0000%'
