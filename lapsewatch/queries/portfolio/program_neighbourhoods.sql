-- uses: clean_programs, cleaned_texts
WITH cells AS (
    SELECT
        c.codigo_programa,
        c.estado,
        c.valor_ultima_cuota AS fee,
        nullif(limpio, '') AS localidad,
        nullif(trim(lower(split_part(direccion, '#', 1)), ' '), '') AS calle,
        try_cast(split_part(coordenadas, ',', 1) AS DOUBLE) AS north,
        try_cast(split_part(coordenadas, ',', 2) AS DOUBLE) AS east,
        regexp_full_match(coordenadas, ' *[+-]?\d+(\.\d+)? *, *[+-]?\d+(\.\d+)? *')
            AND abs(north) <= 90 AND abs(east) <= 180 AS is_surveyed
    FROM clean_programs AS c
    JOIN program_export USING (fila)
    LEFT JOIN cleaned_texts ON raw = localidad_venta
    WHERE c.codigo_programa IS NOT NULL
    QUALIFY fila = min(fila) OVER (PARTITION BY c.codigo_programa)
),
surveyed AS (SELECT * FROM cells WHERE is_surveyed),
streets AS (
    SELECT localidad, calle, avg(north) AS north, avg(east) AS east FROM surveyed GROUP BY ALL
),
localities AS (SELECT localidad, avg(north) AS north, avg(east) AS east FROM surveyed GROUP BY ALL),
placed AS (
    SELECT
        codigo_programa,
        CASE
            WHEN is_surveyed THEN 'own'
            WHEN s.north IS NOT NULL THEN 'street'
            WHEN l.north IS NOT NULL THEN 'locality'
            ELSE 'none'
        END AS origen,
        if(is_surveyed, cells.north, coalesce(s.north, l.north)) AS latitud,
        if(is_surveyed, cells.east, coalesce(s.east, l.east)) AS longitud
    FROM cells
    LEFT JOIN streets AS s USING (localidad, calle)
    LEFT JOIN localities AS l USING (localidad)
)
SELECT
    placed.*,
    count(other.codigo_programa) AS vecinos,
    count(*) FILTER (other.estado = 'Inactivo') / nullif(vecinos, 0) AS tasa_bajas,
    avg(fee) FILTER (fee > 0 AND fee < 1200000) AS cuota_media
FROM placed
LEFT JOIN surveyed AS other
    ON other.codigo_programa <> placed.codigo_programa
    AND pow(sin(radians(north - latitud) / 2), 2)
        + cos(radians(north)) * cos(radians(latitud)) * pow(sin(radians(east - longitud) / 2), 2)
        <= pow(sin(250 / 6371000 / 2), 2)
GROUP BY placed.codigo_programa, origen, latitud, longitud
