-- uses: cancellation_times, invoice_lines, collection_attempts
WITH sound AS (
    SELECT *, (max(fecha_solicitud) OVER ())::DATE - 180 AS fecha_corte
    FROM program_export
    LEFT JOIN cancellation_times USING (fila)
    WHERE unnamed_21 IS NULL
        AND tipo_programa <> 'Empresarial'
        AND (fecha_rescindido IS NULL OR rescindido IS NOT NULL)
        AND codigo_programa IS NOT NULL
        AND fecha_solicitud IS NOT NULL
),
running AS (
    SELECT
        codigo_programa,
        fecha_corte,
        first(fila ORDER BY fecha_solicitud, fila) AS first_row,
        min(fecha_solicitud)::DATE AS started,
        max(rescindido)::DATE AS ended,
        count(*) FILTER (trim(split_part(estado_actual, '-', 1), ' ') = 'Inactivo') AS inactive_rows
    FROM sound
    GROUP BY codigo_programa, fecha_corte
    HAVING started <= fecha_corte AND (ended > fecha_corte OR ended IS NULL AND inactive_rows = 0)
)
SELECT
    r.codigo_programa,
    fecha_corte,
    (fecha_corte - started)::INTEGER AS duracion,
    billed.*,
    attempted.*,
    if(ended <= fecha_corte + 180, 1, 0) AS label
FROM
    running AS r,
    LATERAL (
        SELECT
            count(*) AS q_facturas,
            avg(porcentaje_descuento) AS prom_perc_desc,
            count(*) FILTER (valor_descuento > 0) AS q_desc_otorgado
        FROM invoice_lines
        WHERE fila = first_row AND periodo_inicial <= fecha_corte
    ) AS billed,
    LATERAL (
        SELECT
            count(*) FILTER (comentario = 'Gestión de recaudo exitosa') AS gestion_exitosa,
            count(*) FILTER (comentario = 'Gestión de recaudo no exitosa') AS gestion_no_exitoso,
            count(*) FILTER (comentario = 'Gestión no ejecutada para el día planeado')
                AS gestion_no_ejecutada,
            count(*) FILTER (
                comentario = 'Gestión de recaudo cambio en cuotas de carpeta de pagos del cliente'
            ) AS gestion_cambio_cuotas
        FROM collection_attempts
        WHERE fila = first_row AND fecha_envio <= fecha_corte AND fecha_ideal <= fecha_corte
    ) AS attempted
