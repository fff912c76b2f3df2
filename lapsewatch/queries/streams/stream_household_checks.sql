-- uses: member_categories
SELECT *, madre < 2 AND esposa < 2 AND esposo < 2 AS plausible
FROM (
    SELECT
        nombre_tomador AS tomador,
        count(*) AS inscritos,
        avg(if(isnan(edad_inscrito), NULL, edad_inscrito)) AS promedio_edad_inscritos
    FROM member_roster
    GROUP BY nombre_tomador
)
JOIN (
    SELECT
        tomador,
        count(sucursal_venta) FILTER (categoria = 'madre') AS madre,
        count(sucursal_venta) FILTER (categoria = 'esposa') AS esposa,
        count(sucursal_venta) FILTER (categoria = 'esposo') AS esposo
    FROM member_categories
    WHERE familia = 'parentesco'
    GROUP BY tomador
) USING (tomador)
