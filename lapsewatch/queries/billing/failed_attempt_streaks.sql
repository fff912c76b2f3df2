-- uses: collection_attempts, first_rows
WITH numbered AS (
    SELECT
        codigo_programa,
        fecha_ideal,
        comentario IS NOT DISTINCT FROM 'Gestión de recaudo exitosa' AS succeeded,
        count(*) FILTER (succeeded) OVER (PARTITION BY fila ORDER BY fecha_ideal, posicion) AS run
    FROM collection_attempts
    SEMI JOIN first_rows USING (fila)
),
measured AS (
    SELECT *, count(*) FILTER (NOT succeeded) OVER (PARTITION BY codigo_programa, run) AS failures
    FROM numbered
)
SELECT
    codigo_programa,
    count(*) AS gestiones,
    max(failures) AS racha_maxima,
    arg_max(failures, run) AS racha_actual,
    max(fecha_ideal) FILTER (succeeded) AS ultimo_exito
FROM measured
GROUP BY codigo_programa
