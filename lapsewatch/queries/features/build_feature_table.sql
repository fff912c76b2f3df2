-- uses: holder_features, attempt_features, household_matrix, program_tenure
WITH outcomes AS (
    PIVOT (SELECT codigo_programa, feature, gestiones FROM attempt_features)
    ON feature IN (
        'gestion_exitosa', 'gestion_no_exitoso', 'gestion_no_ejecutada', 'gestion_cambio_cuotas'
    )
    USING max(gestiones)
),
kept AS (
    SELECT *
    FROM holder_features
    JOIN invoice_features USING (fila)
    JOIN (SELECT * EXCLUDE (codigo_programa, valor_ultima_cuota) FROM clean_programs) USING (fila)
    JOIN (SELECT fila, valor_ultima_cuota FROM impute_fees) USING (fila)
    JOIN (SELECT fila, duracion FROM program_tenure) USING (fila)
    LEFT JOIN outcomes USING (codigo_programa)
    LEFT JOIN (SELECT * EXCLUDE (promedio_edad_inscritos) FROM household_matrix) USING (tomador)
    WHERE valor_ultima_cuota > 0 AND valor_ultima_cuota < 1200000 AND plausible IS NOT false
),
categories AS (
    SELECT
        kept AS k,
        q_personas,
        q_mascotas,
        localidad,
        nombre_plan,
        coalesce(COLUMNS([
            'agricultor', 'comerciante', 'docente', 'empleado', 'estudiante', 'hogar',
            'independiente', 'oficios_varios', 'pensionado',
            'esposa', 'esposo', 'hermana', 'hermano', 'hija', 'hijo', 'madre'
        ]), 0)
    FROM kept
)
SELECT
    k.fila,
    k.plan_raw,
    k.profesion_raw,
    k.codigo_programa,
    k.estado,
    k.tomador,
    k.id_tomador,
    k.profesion_tomador,
    if(
        100 * count(*) OVER (PARTITION BY COLUMNS(* EXCLUDE (k))) < count(*) OVER (),
        'Otros',
        COLUMNS(* EXCLUDE (k))::VARCHAR
    ),
    k.edad,
    k.dia_pago_cuota,
    k.duracion,
    k.prom_perc_desc,
    k.promedio_edad_inscritos,
    k.valor_ultima_cuota,
    k.cambio_cuota,
    k.q_facturas,
    k.q_desc_otorgado,
    coalesce(k.gestion_exitosa, 0) AS gestion_exitosa,
    coalesce(k.gestion_no_exitoso, 0) AS gestion_no_exitoso,
    coalesce(k.gestion_no_ejecutada, 0) AS gestion_no_ejecutada,
    coalesce(k.gestion_cambio_cuotas, 0) AS gestion_cambio_cuotas
FROM categories
