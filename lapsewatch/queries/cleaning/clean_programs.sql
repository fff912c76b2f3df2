-- uses: kept_export, cancellation_times
SELECT
    fila,
    codigo_programa,
    trim(split_part(estado_actual, '-', 1), ' ') AS estado,
    tomador,
    CASE WHEN NOT regexp_matches(documento_cliente, '^$|C|M') THEN documento_cliente END
        AS id_tomador,
    if(isnan(edad), NULL, edad) AS edad,
    inscritos_activos AS q_personas,
    mascotas_activas AS q_mascotas,
    fecha_solicitud,
    rescindido AS fecha_rescindido,
    try_cast(regexp_extract(valor_cuota_1, '^ *([+-]?\d+(\.\d+)?([eE][+-]?\d+)?) *$', 1) AS DOUBLE)
        AS valor_cuota_1,
    if(isnan(valor_ultima_cuota), NULL, valor_ultima_cuota) AS valor_ultima_cuota,
    day(fecha_ideal_pago)::INTEGER AS dia_pago_cuota
FROM kept_export
LEFT JOIN cancellation_times USING (fila)
WHERE unnamed_21 IS NULL
    AND tipo_programa <> 'Empresarial'
    AND (kept_export.fecha_rescindido IS NULL OR rescindido IS NOT NULL)
