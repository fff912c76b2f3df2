-- uses: invoice_lines, collection_attempts, first_rows
SELECT
    i.codigo_programa,
    i.posicion,
    cuota_con_descuento,
    count(a.fila) AS gestiones,
    min(fecha_envio) FILTER (comentario = 'Gestión de recaudo exitosa') AS fecha_cobro,
    CASE
        WHEN fecha_cobro IS NOT NULL THEN 'collected'
        WHEN gestiones > 0 THEN 'failed'
        ELSE 'not_attempted'
    END AS resultado
FROM invoice_lines AS i
SEMI JOIN first_rows USING (fila)
LEFT JOIN collection_attempts AS a
    ON a.fila = i.fila AND fecha_ideal BETWEEN periodo_inicial AND periodo_final
GROUP BY i.codigo_programa, i.posicion, cuota_con_descuento
