SELECT submission_name, count(*) FILTER (n_predictions = 0) AS n_absent,
       count(*) FILTER (n_predictions > 0 AND predicted_weight IS NULL) AS n_empty,
       n_absent + n_empty AS n_missing, coalesce(max(preview), '') AS preview
FROM (SELECT DISTINCT submission_name FROM submissions)
LEFT JOIN aligned USING (submission_name)
LEFT JOIN missing_previews USING (submission_name)
GROUP BY submission_name
