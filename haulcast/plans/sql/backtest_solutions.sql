WITH periods AS (
    SELECT id, rm_id, years_back, (forecast_start_date - to_years(years_back))::DATE AS period_start,
           (forecast_end_date - to_years(years_back))::DATE AS period_end
    FROM (SELECT *, unnest([1, 2, 3]) AS years_back FROM prediction_mapping)
)
SELECT id, years_back, period_start, period_end, count(row_no) AS n_deliveries, greatest(sum(kg), 0) AS weight
FROM periods p LEFT JOIN deliveries d ON d.rm_id = p.rm_id AND arrival_day BETWEEN period_start AND period_end
GROUP BY ALL
