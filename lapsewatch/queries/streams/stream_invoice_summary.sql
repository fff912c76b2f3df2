WITH newest AS (
    SELECT
        codigo_programa,
        fecha_corte,
        fila,
        try(CASE WHEN json_type(cuotas) = 'ARRAY' THEN json_extract(cuotas, '$[*]') END) AS items
    FROM program_updates
    WHERE codigo_programa IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY codigo_programa ORDER BY fecha_corte DESC, fila DESC
    ) = 1
),
invoices AS (
    SELECT
        codigo_programa,
        list_transform(
            unnest(items) ->> ['porcentajeDescuento', 'valorDescuento'],
            lambda text: try_cast(
                regexp_extract(text, '^ *([+-]?\d+(\.\d+)?([eE][+-]?\d+)?) *$', 1) AS DOUBLE
            )
        ) AS discount
    FROM newest
    WHERE list_filter(items, lambda item: json_type(item) IS DISTINCT FROM 'OBJECT') = []
)
SELECT
    codigo_programa,
    fecha_corte,
    fila,
    count(discount) AS q_facturas,
    avg(discount[1]) AS prom_perc_desc,
    count(*) FILTER (discount[2] > 0) AS q_desc_otorgado
FROM newest
LEFT JOIN invoices USING (codigo_programa)
GROUP BY ALL
