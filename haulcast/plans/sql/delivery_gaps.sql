SELECT rm_id, count(*) AS n_days, min(arrival_day) AS first_day, max(arrival_day) AS last_day,
       median(gap)::DOUBLE AS median_gap, max(gap)::INT AS max_gap, (DATE '2015-01-01' - last_day)::INT AS days_idle,
       days_idle > max_gap AS unusually_idle
FROM (
    SELECT *, arrival_day - lag(arrival_day) OVER (PARTITION BY rm_id ORDER BY arrival_day) AS gap
    FROM (SELECT DISTINCT rm_id, arrival_day FROM deliveries WHERE arrival_day < '2015-01-01')
)
GROUP BY rm_id
