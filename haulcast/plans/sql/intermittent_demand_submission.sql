WITH days AS (
    SELECT id, arrival_day, sum(kg) AS size FROM prediction_mapping JOIN deliveries USING (rm_id)
    WHERE arrival_day < forecast_start_date GROUP BY id, arrival_day HAVING size > 0 AND NOT isnan(size)
),
smoothed AS (
    SELECT id, list_reduce(list(size ORDER BY arrival_day), lambda s, x: 0.9 * s + 0.1 * x) AS smoothed_size,
           list_reduce(list(gap ORDER BY arrival_day) FILTER (gap IS NOT NULL), lambda s, x: 0.9 * s + 0.1 * x)
               AS smoothed_interval
    FROM (SELECT *, (arrival_day - lag(arrival_day) OVER (PARTITION BY id ORDER BY arrival_day))::DOUBLE AS gap
        FROM days)
    GROUP BY id
)
SELECT id, smoothed_size, smoothed_interval,
       CASE WHEN smoothed_interval IS NULL OR forecast_end_date < forecast_start_date THEN 0
            ELSE smoothed_size / smoothed_interval * (forecast_end_date - forecast_start_date + 1) END
                AS predicted_weight
FROM prediction_mapping LEFT JOIN smoothed USING (id)
