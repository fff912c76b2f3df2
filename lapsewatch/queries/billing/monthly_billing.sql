-- uses: invoice_lines, first_rows
SELECT
    date_trunc('month', periodo_inicial)::DATE AS mes,
    tipo_programa,
    count(*) AS facturas,
    count(DISTINCT codigo_programa) AS programas,
    count(*) FILTER (valor_descuento > 0) AS con_descuento,
    sum(cuota_sin_descuento) AS bruto,
    sum(cuota_con_descuento) AS neto,
    sum(valor_descuento) AS descuento
FROM invoice_lines
JOIN first_rows USING (fila, codigo_programa)
GROUP BY ALL
