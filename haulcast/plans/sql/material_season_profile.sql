WITH parts AS (
    SELECT rm_id, total_weight, n,
           coalesce(sum(kg) FILTER (month(arrival_day) = n), 0) AS in_month,
           coalesce(sum(kg) FILTER (isodow(arrival_day) = n), 0) AS on_weekday
    FROM (SELECT rm_id, sum(kg) AS total_weight, unnest(generate_series(1, 12)) AS n FROM inbound GROUP BY rm_id)
    JOIN inbound USING (rm_id)
    GROUP BY ALL
)
SELECT rm_id, total_weight, list(in_month / total_weight ORDER BY n) AS month_shares,
       list(on_weekday / total_weight ORDER BY n)[1:7] AS weekday_shares,
       first(n ORDER BY in_month DESC, n)::INT AS peak_month
FROM parts GROUP BY rm_id, total_weight
