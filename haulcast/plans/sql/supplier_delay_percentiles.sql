WITH delays AS (
    SELECT l.supplier_id, list((arrival_day - delivery_date)::INT ORDER BY arrival_day - delivery_date) AS sorted,
           count(*) AS n, count(*) FILTER (arrival_day <= delivery_date) AS n_on_time
    FROM order_lines l JOIN timed USING (purchase_order_id, item_no)
    WHERE l.supplier_id IS NOT NULL AND delivery_date IS NOT NULL AND arrival_day IS NOT NULL
    GROUP BY l.supplier_id
)
SELECT supplier_id, n AS n_deliveries, n_on_time / n AS on_time_share, sorted[(20 * n + 99) // 100] AS delay_p20,
       sorted[(50 * n + 99) // 100] AS delay_p50, sorted[(80 * n + 99) // 100] AS delay_p80
FROM delays
