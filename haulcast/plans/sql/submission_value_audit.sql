SELECT submission_name, count(*) AS n_rows, count(*) FILTER (NOT is_known) AS n_unknown,
       count(*) FILTER (is_known AND v IS NULL) AS n_null, count(*) FILTER (is_known AND v < 0) AS n_negative,
       count(*) FILTER (is_known AND v > 0 AND isinf(v)) AS n_infinite, count(*) FILTER (is_known AND v = 0) AS n_zero,
       count(*) FILTER (is_known AND v > 0 AND isfinite(v)) AS n_positive,
       n_null + n_negative + n_infinite = 0 AS values_ok
FROM (
    SELECT submission_name, predicted_weight AS v,
           EXISTS (FROM solution s WHERE s.id IS NOT DISTINCT FROM p.id) AS is_known
    FROM predictions p
)
GROUP BY submission_name
