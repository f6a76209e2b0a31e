WITH periods AS (
    SELECT *, forecast_end_date - forecast_start_date + 1 AS n_days,
           (SELECT forecast_start_date - min(arrival_day) FROM deliveries d WHERE d.rm_id = m.rm_id) AS age
    FROM prediction_mapping m
),
origins AS (
    SELECT *, unnest([0] || if(n_days >= 1 AND age > 0, range(n_days, age, 7), [])) AS back FROM periods
),
weights AS (
    SELECT id, back,
           greatest(sum(kg) FILTER (ahead >= 0 AND ahead < n_days), 0) AS actual,
           greatest(sum(kg) FILTER (ahead >= -365 AND ahead < least(n_days - 365, 0)), 0) AS prior_year,
           greatest(sum(kg) FILTER (ahead BETWEEN -90 AND -1), 0) * (n_days / 90) AS recent_rate
    FROM (SELECT *, arrival_day - forecast_start_date + back AS ahead FROM origins LEFT JOIN deliveries USING (rm_id))
    GROUP BY id, back, n_days
),
scores AS (
    SELECT id, count(*) AS n_origins, avg(greatest(0.2 * actual, -0.8 * actual)) AS score_zero,
           avg(greatest(0.2 * (actual - prior_year), -0.8 * (actual - prior_year))) AS score_prior_year,
           avg(greatest(0.2 * (actual - recent_rate), -0.8 * (actual - recent_rate))) AS score_recent_rate,
           least(score_zero, score_prior_year, score_recent_rate) + 0.000001 AS good_enough
    FROM weights WHERE back > 0 GROUP BY id
)
SELECT id, coalesce(n_origins, 0)::INT AS n_origins, score_zero, score_prior_year, score_recent_rate,
       CASE WHEN good_enough IS NULL OR score_zero <= good_enough THEN 'zero'
            WHEN score_prior_year <= good_enough THEN 'prior_year' ELSE 'recent_rate' END AS method,
       CASE method WHEN 'zero' THEN 0 WHEN 'prior_year' THEN prior_year ELSE recent_rate END AS predicted_weight
FROM weights LEFT JOIN scores USING (id) WHERE back = 0
