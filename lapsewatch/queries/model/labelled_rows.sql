-- uses: prepared_numbers
SELECT
    fila,
    if(trim(estado, ' ') = 'Inactivo', 1, 0) AS label,
    if(n.gestion_no_ejecutada > n.gestion_exitosa, 1, 0) AS prediction
FROM prepared_features
JOIN prepared_numbers AS n USING (fila)
WHERE trim(estado, ' ') IN ('Activo', 'Inactivo')
