SELECT rm_id, date_trunc('week', arrival_day)::DATE AS week_start, count(*) AS n_deliveries, sum(kg) AS total_weight,
       max(arrival_utc) AS last_arrival
FROM deliveries GROUP BY ALL
