-- uses: prepared_categories, labelled_rows
SELECT
    localidad,
    nombre_plan,
    q_mascotas,
    count(*) AS filas,
    count(*) FILTER (label = 1) AS inactivos,
    avg(label) AS tasa,
    avg(label) / (SELECT nullif(avg(label), 0) FROM labelled_rows) AS lift
FROM prepared_categories
JOIN labelled_rows USING (fila)
GROUP BY CUBE (localidad, nombre_plan, q_mascotas)
HAVING count(*) > 0
