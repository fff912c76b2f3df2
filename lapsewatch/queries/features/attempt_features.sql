-- uses: commented_attempts
SELECT
    codigo_programa,
    comentario,
    CASE comentario
        WHEN 'Gestión de recaudo exitosa' THEN 'gestion_exitosa'
        WHEN 'Gestión de recaudo no exitosa' THEN 'gestion_no_exitoso'
        WHEN 'Gestión no ejecutada para el día planeado' THEN 'gestion_no_ejecutada'
        WHEN 'Gestión de recaudo cambio en cuotas de carpeta de pagos del cliente'
            THEN 'gestion_cambio_cuotas'
        ELSE comentario
    END AS feature,
    count(*) AS gestiones
FROM commented_attempts
GROUP BY codigo_programa, comentario
QUALIFY 100 * sum(count(*)) OVER (PARTITION BY comentario) >= sum(count(*)) OVER ()
    AND comentario <> 'otros'
