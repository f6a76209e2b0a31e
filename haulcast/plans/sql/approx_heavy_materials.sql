SELECT *, sum(estimated_weight) OVER (PARTITION BY month_start) AS month_weight
FROM (SELECT date_trunc('month', arrival_day)::DATE AS month_start, rm_id,
    sum(kg) AS estimated_weight FROM inbound GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY month_start ORDER BY estimated_weight DESC, rm_id) <= 5
