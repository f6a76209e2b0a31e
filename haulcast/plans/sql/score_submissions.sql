WITH checked AS (
    SELECT submission_name, avg(greatest(0.2 * (weight - predicted_weight), -0.8 * (weight - predicted_weight)))
               AS mean_loss,
           CASE WHEN bool_or(n_actuals > 1 OR n_predictions > 1) THEN 'duplicate_id'
                WHEN bool_or(n_actuals > 0 AND predicted_weight IS NULL) THEN 'missing_prediction'
                WHEN bool_or(weight < 0 OR predicted_weight < 0) THEN 'negative_value'
                WHEN bool_or(weight IS NULL) OR NOT isfinite(mean_loss) THEN 'non_finite'
                ELSE 'ok' END AS status
    FROM (SELECT DISTINCT submission_name FROM submissions) LEFT JOIN aligned USING (submission_name)
    GROUP BY submission_name
)
SELECT submission_name, status, CASE WHEN status = 'ok' THEN mean_loss END AS score,
       CASE WHEN status = 'missing_prediction' THEN preview END AS missing_ids
FROM checked LEFT JOIN missing_previews USING (submission_name)
