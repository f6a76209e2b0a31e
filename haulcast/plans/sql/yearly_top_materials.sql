WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY arrival_year ORDER BY -total_weight, rm_id) AS place,
           sum(total_weight) OVER (PARTITION BY arrival_year) AS year_weight
    FROM (
        SELECT year(arrival_day)::INT AS arrival_year, rm_id, sum(kg) AS total_weight
        FROM deliveries WHERE dayofyear(arrival_day) <= 150 GROUP BY ALL
    )
)
SELECT r.arrival_year, r.rm_id, r.place::INT AS weight_rank, r.total_weight,
       r.total_weight / nullif(r.year_weight, 0) AS weight_share, p.total_weight AS prior_weight, p.place AS prior_rank
FROM ranked r LEFT JOIN ranked p ON p.rm_id = r.rm_id AND p.arrival_year = r.arrival_year - 1
WHERE r.place <= 5
