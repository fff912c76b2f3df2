-- uses: member_categories
SELECT *, soporte >= umbral AS frecuente
FROM (
    SELECT
        familia,
        categoria,
        count(*) AS filas,
        count(DISTINCT tomador) AS soporte,
        if(familia = 'profesion', 1, 3) * (SELECT count(sucursal_venta) FROM member_roster) / 100
            AS umbral
    FROM member_categories
    GROUP BY familia, categoria
)
