SELECT 'solution' AS side, NULL::VARCHAR AS submission_name, id, count(*) AS n_rows,
       count(DISTINCT coalesce(weight, 'nan'::DOUBLE)) AS n_values
FROM solution GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'submission', submission_name, id, count(*), count(DISTINCT coalesce(predicted_weight, 'nan'::DOUBLE))
FROM submissions p SEMI JOIN solution s ON s.id IS NOT DISTINCT FROM p.id
GROUP BY submission_name, id HAVING count(*) > 1
