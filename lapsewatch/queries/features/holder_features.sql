-- uses: clean_programs, cleaned_texts
WITH holders AS (
    SELECT DISTINCT
        nombre_tomador,
        plan_exequial AS plan_raw,
        profesion_tomador AS profesion_raw,
        avg(if(isnan(edad_inscrito), NULL, edad_inscrito)) OVER (PARTITION BY nombre_tomador) AS age
    FROM member_roster
),
labels AS (
    SELECT raw, replace(replace(limpio, ' ', ''), 'identificada', 'noIdentificado') AS word
    FROM cleaned_texts
)
SELECT
    fila,
    plan_raw,
    profesion_raw,
    plans.word AS nombre_plan,
    if(professions.word = '', 'noIdentificada', professions.word) AS profesion_tomador,
    coalesce(limpio, 'nan') AS localidad,
    coalesce(age, c.edad) AS promedio_edad_inscritos
FROM clean_programs AS c
JOIN program_export USING (fila)
LEFT JOIN holders ON nombre_tomador = c.tomador
LEFT JOIN cleaned_texts ON cleaned_texts.raw = localidad_venta
JOIN labels AS plans ON plans.raw = coalesce(plan_raw, 'No Identificada')
JOIN labels AS professions ON professions.raw = coalesce(profesion_raw, 'No Identificada')
