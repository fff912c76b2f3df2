-- uses: encode_features
SELECT
    fila,
    (COLUMNS(* EXCLUDE (fila, label))
        - avg(COLUMNS(* EXCLUDE (fila, label))) FILTER (label IS NOT NULL) OVER ())
    / coalesce(
        nullif(stddev_pop(COLUMNS(* EXCLUDE (fila, label))) FILTER (label IS NOT NULL) OVER (), 0),
        1
    )
FROM encode_features
