-- uses: payloads
SELECT
    fila,
    posicion,
    codigo_programa,
    trim(string_split(attempt ->> 'Estado', '-')[1], ' ') AS estado,
    trim(string_split(attempt ->> 'Estado', '-')[2], ' ') AS comentario,
    try_cast(regexp_extract(attempt ->> 'FechaEnvio', '^\d{4}-\d\d-\d\d') AS DATE)
        AS fecha_envio,
    try_cast(regexp_extract(attempt ->> 'fechaidealpago', '^\d{4}-\d\d-\d\d') AS DATE)
        AS fecha_ideal,
    (fecha_envio - fecha_ideal)::INTEGER AS dias_gestion,
    attempt ->> 'Mensaje' AS mensaje
FROM (
    SELECT
        fila,
        codigo_programa,
        unnest(objects) AS attempt,
        generate_subscripts(objects, 1)::INTEGER AS posicion
    FROM payloads
    WHERE columna = 'gestiones_recaudo'
)
WHERE estado IS NOT NULL AND dias_gestion IS NOT NULL
