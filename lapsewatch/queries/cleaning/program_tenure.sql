-- uses: clean_programs
SELECT
    fila,
    codigo_programa,
    fecha_fin,
    dias,
    if(dias > 0, dias, avg(dias) OVER (PARTITION BY q_personas, q_mascotas)) AS duracion
FROM (
    SELECT
        *,
        coalesce(fecha_rescindido, latest) AS fecha_fin,
        floor((epoch_us(fecha_fin) - epoch_us(fecha_solicitud)) / 86400e6)::BIGINT AS dias
    FROM (SELECT *, (SELECT max(fecha_solicitud) FROM kept_export) AS latest FROM clean_programs)
)
WHERE q_personas IS NOT NULL AND q_mascotas IS NOT NULL
