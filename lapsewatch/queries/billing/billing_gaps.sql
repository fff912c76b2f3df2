-- uses: invoice_lines, first_rows
WITH periods AS (
    SELECT codigo_programa, periodo_inicial, periodo_final
    FROM invoice_lines
    SEMI JOIN first_rows USING (fila)
    WHERE periodo_inicial <= periodo_final
)
SELECT
    codigo_programa,
    ending.periodo_final + 1 AS desde,
    min(later.periodo_inicial) - 1 AS hasta,
    (hasta - desde + 1)::INTEGER AS dias
FROM periods AS ending
JOIN periods AS later USING (codigo_programa)
WHERE later.periodo_final > ending.periodo_final
GROUP BY codigo_programa, ending.periodo_final
HAVING dias > 0
