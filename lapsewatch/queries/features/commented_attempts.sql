-- uses: invoice_features, collection_attempts
SELECT codigo_programa, comentario
FROM collection_attempts
SEMI JOIN invoice_features USING (fila)
WHERE comentario IS NOT NULL
