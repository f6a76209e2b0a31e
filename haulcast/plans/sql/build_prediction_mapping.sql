SELECT row_number() OVER (ORDER BY rm_id, n_days) AS id, rm_id,
       DATE '2015-01-01' AS forecast_start_date, DATE '2014-12-31' + n_days AS forecast_end_date
FROM (
    SELECT DISTINCT rm_id, unnest([30, 60, 90, 120, 150]) AS n_days
    FROM deliveries WHERE DATE '2015-01-01' - arrival_day BETWEEN 1 AND 730
)
