SELECT row_no, rm_id, arrival_utc,
       sum(kg) OVER (by_time RANGE 7 * 86400000000 - 1 PRECEDING) AS weight_7d,
       sum(kg) OVER (by_time RANGE 30 * 86400000000 - 1 PRECEDING) AS weight_30d,
       sum(kg) OVER (by_time RANGE 150 * 86400000000 - 1 PRECEDING) AS weight_150d
FROM deliveries
WINDOW by_time AS (PARTITION BY rm_id ORDER BY epoch_us(arrival_utc))
