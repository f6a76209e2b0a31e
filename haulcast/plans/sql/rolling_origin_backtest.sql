WITH windows AS (
    SELECT origin, h, rm_id,
           greatest(sum(if(arrival_day >= origin, kg, 0)), 0) AS actual,
           greatest(sum(if(arrival_day - (origin - 365) BETWEEN 0 AND h - 1, kg, 0)), 0) AS prior_year,
           greatest(h / 90 * sum(if(origin - arrival_day BETWEEN 1 AND 90, kg, 0)), 0) AS recent_rate
    FROM (SELECT origin, unnest([30, 90, 150]) AS h FROM month_starts WHERE origin <= '2014-08-01')
    JOIN deliveries ON arrival_day < origin + h
    GROUP BY origin, h, rm_id HAVING min(arrival_day) < origin
)
SELECT origin, h AS horizon_days, method, count(*) AS n_materials, avg(greatest(0.2 * d, -0.8 * d)) AS score
FROM (
    SELECT *, unnest(['zero', 'prior_year', 'recent_rate']) AS method,
           actual - unnest([0, prior_year, recent_rate]) AS d
    FROM windows
)
GROUP BY origin, h, method
