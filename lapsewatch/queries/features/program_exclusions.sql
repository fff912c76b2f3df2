-- uses: invoice_features, household_matrix
SELECT
    fila,
    e.codigo_programa,
    CASE
        WHEN kept_export.copias IS NULL THEN 'duplicate'
        WHEN e.unnamed_21 IS NOT NULL THEN 'overflow'
        WHEN e.tipo_programa IS NULL THEN 'no_type'
        WHEN e.fecha_rescindido IS NOT NULL AND rescindido IS NULL THEN 'shifted'
        WHEN e.tipo_programa = 'Empresarial' THEN 'corporate'
        WHEN e.inscritos_activos IS NULL OR e.mascotas_activas IS NULL THEN 'no_household_size'
        WHEN q_facturas IS NULL THEN 'no_invoices'
        WHEN (f.valor_ultima_cuota > 0 AND f.valor_ultima_cuota < 1200000) IS NOT true
            THEN 'fee_range'
        WHEN NOT plausible THEN 'household'
    END AS motivo
FROM program_export AS e
LEFT JOIN household_matrix USING (tomador)
LEFT JOIN kept_export USING (fila)
LEFT JOIN cancellation_times USING (fila)
LEFT JOIN invoice_features USING (fila)
LEFT JOIN impute_fees AS f USING (fila)
WHERE motivo IS NOT NULL
