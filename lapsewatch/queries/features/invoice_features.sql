-- uses: impute_fees, invoice_lines
WITH taken AS (
    SELECT * FROM impute_fees
    WHERE fila IN (SELECT fila FROM clean_programs WHERE q_personas + q_mascotas IS NOT NULL)
),
pooled AS (
    SELECT
        codigo_programa,
        count(*) AS q_facturas,
        avg(porcentaje_descuento) AS prom_perc_desc,
        count(*) FILTER (valor_descuento > 0) AS q_desc_otorgado
    FROM invoice_lines
    SEMI JOIN taken USING (fila)
    GROUP BY codigo_programa
)
SELECT fila, pooled.*, valor_ultima_cuota - valor_cuota_1 AS cambio_cuota
FROM taken
JOIN pooled USING (codigo_programa)
