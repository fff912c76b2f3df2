-- uses: all_exports
SELECT *
FROM all_exports
QUALIFY rank() OVER (PARTITION BY codigo_programa ORDER BY fecha_corte DESC NULLS LAST) = 1
    AND row_number() OVER (
        PARTITION BY codigo_programa, estado_actual, fecha_corte
        ORDER BY fecha_solicitud NULLS LAST, fila
    ) = 1
