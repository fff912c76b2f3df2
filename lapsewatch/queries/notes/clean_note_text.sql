-- uses: cleaned_texts
SELECT DISTINCT nota_id, limpio
FROM program_notes
LEFT JOIN cleaned_texts ON raw = texto
