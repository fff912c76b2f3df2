-- uses: invoice_lines, first_rows, cancellation_times
SELECT
    codigo_programa,
    posicion,
    periodo_inicial,
    lag(cuota_sin_descuento) OVER (PARTITION BY fila ORDER BY periodo_inicial, posicion)
        AS cuota_anterior,
    cuota_sin_descuento - cuota_anterior AS cambio,
    coalesce(rescindido::DATE - periodo_inicial BETWEEN 0 AND 90, false) AS cancelado
FROM invoice_lines
SEMI JOIN first_rows USING (fila)
LEFT JOIN cancellation_times USING (fila)
WHERE periodo_inicial IS NOT NULL AND cuota_sin_descuento IS NOT NULL
QUALIFY cambio <> 0
