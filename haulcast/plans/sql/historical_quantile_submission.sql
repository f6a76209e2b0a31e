WITH runs AS (
    SELECT id, rm_id, n_days, forecast_start_date - unnest(generate_series(n_days, 365))::INT AS run_start
    FROM (SELECT *, (forecast_end_date - forecast_start_date + 1)::INT AS n_days FROM prediction_mapping)
    WHERE n_days BETWEEN 1 AND 365
),
days AS (SELECT rm_id, arrival_day, sum(kg) AS kg FROM deliveries GROUP BY ALL),
totals AS (
    SELECT id, run_start, coalesce(sum(kg), 0) AS total
    FROM runs r LEFT JOIN days d ON d.rm_id = r.rm_id AND arrival_day >= run_start AND arrival_day < run_start + n_days
    GROUP BY id, run_start
)
SELECT id, count(run_start)::INT AS n_periods,
       greatest(list(total ORDER BY total)[(n_periods + 4) // 5], 0) AS predicted_weight
FROM prediction_mapping LEFT JOIN totals USING (id) GROUP BY id
