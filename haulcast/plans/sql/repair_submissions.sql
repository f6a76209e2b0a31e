WITH given AS (
    SELECT submission_name, id, rm_id, forecast_start_date, forecast_end_date, count(p.id) AS n_rows,
           min(predicted_weight) FILTER (isfinite(predicted_weight)) AS smallest
    FROM (SELECT unnest((SELECT list(DISTINCT submission_name) FROM submissions)) AS submission_name,
        * FROM prediction_mapping)
    LEFT JOIN submissions p USING (submission_name, id)
    GROUP BY ALL
)
SELECT submission_name, id,
       max(greatest(smallest, 0))
           OVER (PARTITION BY submission_name, rm_id, forecast_start_date ORDER BY forecast_end_date)
           AS predicted_weight,
       n_rows <> 1 OR smallest IS DISTINCT FROM predicted_weight AS changed
FROM given
