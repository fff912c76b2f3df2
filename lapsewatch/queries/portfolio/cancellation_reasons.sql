-- uses: clean_programs
SELECT
    anio,
    motivo,
    count(*) AS filas,
    count(*) / sum(count(*)) OVER (PARTITION BY anio) AS participacion,
    coalesce(sum(fee) FILTER (fee > 0 AND fee < 1200000), 0) AS cuota_perdida
FROM (
    SELECT
        year(c.fecha_rescindido)::INTEGER AS anio,
        trim(string_split(estado_actual, '-')[2], ' ') AS motivo,
        c.valor_ultima_cuota AS fee
    FROM clean_programs AS c
    JOIN program_export USING (fila)
    WHERE estado = 'Inactivo'
)
GROUP BY anio, motivo
