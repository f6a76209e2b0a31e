WITH prior AS (
    SELECT id, greatest(sum(kg), 0) AS predicted
    FROM prediction_mapping m
    LEFT JOIN deliveries d ON d.rm_id = m.rm_id
        AND arrival_day BETWEEN forecast_start_date - INTERVAL 1 YEAR AND forecast_end_date - INTERVAL 1 YEAR
    GROUP BY id
)
SELECT unnest(['zero', 'prior_year']) AS forecast_name, count(*) AS n_ids,
       unnest([avg(0.2 * weight), avg(greatest(0.2 * (weight - predicted), -0.8 * (weight - predicted)))]) AS score
FROM prior JOIN targets USING (id)
