SELECT rm_id, arrival_day, count(*) AS n_deliveries, sum(kg) AS day_weight,
       sum(sum(kg)) OVER (PARTITION BY rm_id, year(arrival_day) ORDER BY arrival_day) AS year_to_date_weight
FROM deliveries GROUP BY rm_id, arrival_day
