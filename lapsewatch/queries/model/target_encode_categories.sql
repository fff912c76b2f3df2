-- uses: prepared_categories, labelled_rows
WITH folded AS (
    SELECT fila, label, ((coalesce(codigo_programa, fila) % 5 + 5) % 5)::INTEGER AS fold
    FROM prepared_features
    LEFT JOIN labelled_rows USING (fila)
),
priors AS (
    SELECT own.fold, coalesce(avg(other.label), 0.5) AS prior
    FROM (SELECT DISTINCT fold FROM folded) AS own
    LEFT JOIN folded AS other ON other.fold <> own.fold
    GROUP BY own.fold
),
cells AS (
    SELECT *
    FROM (UNPIVOT prepared_categories ON COLUMNS(* EXCLUDE (fila)) INTO NAME feature VALUE value)
    JOIN folded USING (fila)
),
rates AS (
    SELECT
        fila,
        label,
        fold,
        feature,
        (coalesce(sum(label) OVER other_folds, 0) + 20 * prior)
            / (count(label) OVER other_folds + 20) AS rate
    FROM cells
    JOIN priors USING (fold)
    WINDOW other_folds AS (
        PARTITION BY feature, value ORDER BY fold
        RANGE BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP
    )
)
PIVOT rates
ON feature IN (
    'q_personas', 'q_mascotas', 'localidad', 'nombre_plan', 'agricultor', 'comerciante', 'docente',
    'empleado', 'estudiante', 'hogar', 'independiente', 'oficios_varios', 'pensionado', 'esposa',
    'esposo', 'hermana', 'hermano', 'hija', 'hijo', 'madre'
)
USING max(rate)
GROUP BY fila, label, fold
