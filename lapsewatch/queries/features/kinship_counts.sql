-- uses: member_support
SELECT tomador, categoria AS parentesco, count(sucursal_venta) AS inscritos
FROM member_categories
JOIN member_support USING (familia, categoria)
WHERE familia = 'parentesco'
    AND frecuente
    AND categoria NOT IN ('otros', 'titular')
    AND tomador IS NOT NULL
GROUP BY tomador, categoria
