-- uses: profession_counts, kinship_counts
WITH professions AS (
    PIVOT profession_counts
    ON profesion IN (
        'agricultor', 'comerciante', 'docente', 'empleado', 'estudiante', 'hogar',
        'independiente', 'oficios varios' AS oficios_varios, 'pensionado'
    )
    USING max(inscritos)
),
kinships AS (
    PIVOT kinship_counts
    ON parentesco IN ('esposa', 'esposo', 'hermana', 'hermano', 'hija', 'hijo', 'madre')
    USING max(inscritos)
),
ages AS (
    SELECT nombre_tomador AS tomador, avg(if(isnan(edad_inscrito), NULL, edad_inscrito)) AS age
    FROM member_roster
    WHERE nombre_tomador IS NOT NULL
    GROUP BY nombre_tomador
)
SELECT *, madre < 2 AND esposa < 2 AND esposo < 2 AS plausible
FROM (
    SELECT tomador, coalesce(COLUMNS(* EXCLUDE (tomador, age)), 0), age AS promedio_edad_inscritos
    FROM ages
    LEFT JOIN professions USING (tomador)
    LEFT JOIN kinships USING (tomador)
)
