-- uses: invoice_lines
SELECT fila, posicion, regla, codigo_programa
FROM (
    SELECT *, unnest([
        if(cuota_sin_descuento + cuota_con_descuento + porcentaje_descuento + valor_descuento
            IS NULL, 'missing_amount', NULL),
        if(abs(cuota_sin_descuento - valor_descuento - cuota_con_descuento) > 1,
            'net_mismatch', NULL),
        if(abs(cuota_sin_descuento * porcentaje_descuento / 100 - valor_descuento) > 1,
            'percent_mismatch', NULL),
        if(periodo_inicial <= periodo_final, NULL, 'bad_period'),
        if(contrato IS NOT NULL AND cuota IS NOT NULL AND first_billed < posicion,
            'repeated_installment', NULL)
    ]) AS regla
    FROM (
        SELECT *, min(posicion) OVER (PARTITION BY fila, contrato, cuota) AS first_billed
        FROM invoice_lines
    )
)
WHERE regla IS NOT NULL
