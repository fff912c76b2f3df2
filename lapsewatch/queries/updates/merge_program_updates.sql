-- uses: current_programs
SELECT
    codigo_programa,
    estado_actual,
    fecha_corte,
    fila,
    fecha_rescindido,
    valor_ultima_cuota,
    CASE
        WHEN fecha_corte IS NULL THEN 'kept'
        WHEN codigo_programa IN (SELECT codigo_programa FROM program_export) THEN 'replaced'
        ELSE 'inserted'
    END AS accion
FROM current_programs
