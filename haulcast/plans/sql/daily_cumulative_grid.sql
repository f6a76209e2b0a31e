WITH days AS (
    SELECT rm_id, dayofyear(arrival_day) AS day_no,
           sum(kg) FILTER (year(arrival_day) = 2014) AS this_year,
           sum(kg) FILTER (year(arrival_day) = 2013) AS prior_year
    FROM deliveries WHERE year(arrival_day) IN (2013, 2014) AND dayofyear(arrival_day) <= 150 GROUP BY ALL
)
SELECT rm_id, day_no::INT AS day_no, DATE '2013-12-31' + day_no::INT AS arrival_day,
       coalesce(this_year, 0) AS day_weight,
       sum(coalesce(this_year, 0)) OVER so_far AS cumulative_weight,
       sum(coalesce(prior_year, 0)) OVER so_far AS prior_cumulative_weight
FROM (SELECT rm_id, unnest(generate_series(1, 150)) AS day_no FROM (SELECT DISTINCT rm_id FROM days))
LEFT JOIN days USING (rm_id, day_no)
WINDOW so_far AS (PARTITION BY rm_id ORDER BY day_no)
