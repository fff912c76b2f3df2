-- uses: prepared_categories
SELECT
    fila,
    if(
        100 * count(*) OVER (PARTITION BY COLUMNS(* EXCLUDE (fila))) < count(*) OVER (),
        'Otros',
        COLUMNS(* EXCLUDE (fila))
    )
FROM prepared_categories
