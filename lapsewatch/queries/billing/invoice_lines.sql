-- uses: payloads
SELECT
    fila,
    posicion,
    codigo_programa,
    invoice ->> 'factura' AS factura,
    amounts[1] AS total_sin_descuento,
    amounts[2] AS total_con_descuento,
    amounts[3] AS cuota_sin_descuento,
    amounts[4] AS cuota_con_descuento,
    amounts[5] AS porcentaje_descuento,
    amounts[6] AS valor_descuento,
    installment[1] AS contrato,
    installment[2] AS cuota,
    bounds[1] AS periodo_inicial,
    bounds[2] AS periodo_final
FROM (
    SELECT
        *,
        list_transform(
            invoice ->> [
                'valorTotalFacturaSinDescuento', 'valorTotalFacturaConDescuento',
                'valorCuotaSinDescuento', 'valorCuotaConDescuento',
                'porcentajeDescuento', 'valorDescuento'
            ],
            lambda text: try_cast(
                regexp_extract(text, '^ *([+-]?\d+(\.\d+)?([eE][+-]?\d+)?) *$', 1) AS DOUBLE
            )
        ) AS amounts,
        string_split(replace(replace(invoice ->> 'cuota', 'Contrato# ', ''), 'Cuota# ', ''), '-')
            AS installment,
        list_transform(
            string_split(translate(invoice ->> 'periodoCuota', ' \', ''), '-'),
            lambda text: try_strptime(regexp_extract(text, '^\d\d?/\d\d?/\d{4}$'), '%d/%m/%Y')::DATE
        ) AS bounds
    FROM (
        SELECT
            fila,
            codigo_programa,
            unnest(objects) AS invoice,
            generate_subscripts(objects, 1)::INTEGER AS posicion
        FROM payloads
        WHERE columna = 'cuotas'
    )
)
