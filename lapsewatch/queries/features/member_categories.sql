-- uses: cleaned_texts
SELECT
    nombre_tomador AS tomador,
    sucursal_venta,
    'profesion' AS familia,
    CASE
        WHEN coalesce(limpio, '') IN ('', 'nan', 'ninguna', 'identificada') THEN 'otros'
        WHEN limpio = 'ama casa' THEN 'hogar'
        ELSE limpio
    END AS categoria
FROM member_roster
LEFT JOIN cleaned_texts ON raw = profesion_inscrito
UNION ALL
SELECT
    nombre_tomador, sucursal_venta, 'parentesco', if(limpio = '', 'otros', coalesce(limpio, 'nan'))
FROM member_roster
LEFT JOIN cleaned_texts ON raw = parentesco
