WITH schemas AS (
    SELECT submission_name,
           CASE WHEN NOT bool_and(has_id) THEN 'ID' WHEN NOT bool_and(has_prediction) THEN 'predicted_weight' END
               AS missing_column
    FROM uploaded_files GROUP BY submission_name
),
non_numeric AS (
    SELECT submission_name FROM uploaded_records GROUP BY ALL HAVING bool_or(is_non_numeric)
               AND NOT bool_and(is_boolean)
),
given AS (
    SELECT submission_name, try_cast(id_number AS BIGINT) AS id,
           if(is_boolean, (lower(prediction) = 'true')::DOUBLE, try_cast(prediction AS DOUBLE)) AS predicted
    FROM uploaded_records WHERE id_text IS NULL OR id_number % 1 = 0 AND id IS NOT NULL
),
lined_up AS (
    SELECT r.submission_name, r.id, n_actuals, weight, count(g.submission_name) AS n_predictions,
           max(predicted) AS predicted
    FROM (SELECT unnest((SELECT list(submission_name) FROM schemas)) AS submission_name, * FROM actuals) r
    LEFT JOIN given g ON g.submission_name = r.submission_name AND g.id IS NOT DISTINCT FROM r.id
    GROUP BY ALL
),
checked AS (
    SELECT submission_name, missing_column,
           avg(greatest(0.2 * (weight - predicted), -0.8 * (weight - predicted))) AS mean_loss,
           CASE WHEN missing_column IS NOT NULL THEN 'missing_column'
                WHEN submission_name IN (FROM non_numeric) THEN 'non_numeric'
                WHEN bool_or(n_actuals > 1 OR n_predictions > 1) THEN 'duplicate_id'
                WHEN bool_or(n_actuals > 0 AND predicted IS NULL) THEN 'missing_prediction'
                WHEN bool_or(weight < 0 OR predicted < 0) THEN 'negative_value'
                WHEN bool_or(weight IS NULL) OR NOT isfinite(mean_loss) THEN 'non_finite'
                ELSE 'ok' END AS status
    FROM schemas LEFT JOIN lined_up USING (submission_name) GROUP BY submission_name, missing_column
)
SELECT submission_name, status, missing_column, CASE WHEN status = 'ok' THEN mean_loss END AS score FROM checked
