-- Every text that some query cleans, with its cleaned form.
WITH texts AS (
    SELECT texto AS raw FROM program_notes
    UNION SELECT localidad_venta FROM program_export
    UNION SELECT unnest([plan_exequial, profesion_tomador, profesion_inscrito, parentesco])
        FROM member_roster
    UNION SELECT 'No Identificada'
),
words AS (
    SELECT raw, trim(unnest(pieces), '_') AS word, generate_subscripts(pieces, 1) AS place
    FROM (
        SELECT
            raw,
            string_split(regexp_replace(lower(raw), '[^\pL\pN\pZ_\t\v\f\r\x85]', '', 'g'), ' ')
                AS pieces
        FROM texts
    )
)
SELECT
    raw,
    translate(
        coalesce(
            string_agg(word, ' ' ORDER BY place) FILTER (
                word <> ''
                AND NOT regexp_matches(word, '[\p{Nd}¹²³]')
                AND word NOT IN (SELECT palabra FROM stop_words)
            ),
            ''
        ),
        'áéíóú',
        'aeiou'
    ) AS limpio
FROM words
GROUP BY raw
