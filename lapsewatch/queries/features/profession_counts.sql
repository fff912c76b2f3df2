-- uses: member_support
SELECT tomador, categoria AS profesion, count(sucursal_venta) AS inscritos
FROM member_categories
JOIN member_support USING (familia, categoria)
WHERE familia = 'profesion' AND frecuente AND categoria <> 'otros' AND tomador IS NOT NULL
GROUP BY tomador, categoria
