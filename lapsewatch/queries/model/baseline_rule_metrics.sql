-- uses: labelled_rows
SELECT
    count(*) FILTER (label = 0 AND prediction = 0) AS tn,
    count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn,
    count(*) FILTER (label = 1 AND prediction = 1) AS tp,
    avg((label = prediction)::INTEGER) AS recall,
    avg(label) * 2 * tp / greatest(2 * tp + fp + fn, 1)
        + avg(1 - label) * 2 * tn / greatest(2 * tn + fp + fn, 1) AS f1,
    (avg(prediction) FILTER (label = 1) + avg(1 - prediction) FILTER (label = 0)) / 2 AS auc
FROM labelled_rows
