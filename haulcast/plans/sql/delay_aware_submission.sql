WITH known AS (
    SELECT * FROM versions WHERE modified_at < (SELECT min(forecast_start_date) FROM prediction_mapping)
    QUALIFY row_number() OVER (PARTITION BY purchase_order_id, item_no ORDER BY modified_at DESC, row_no DESC) = 1
),
past AS (
    SELECT purchase_order_id, item_no, arrival_day, net_weight
    FROM timed WHERE arrival_day < (SELECT min(forecast_start_date) FROM prediction_mapping)
),
usual AS (
    SELECT supplier_id, list_sort(list(arrival_day - delivery_date))[(80 * count(*) + 99) // 100]::INT AS delay
    FROM known JOIN past USING (purchase_order_id, item_no) WHERE delivery_date IS NOT NULL GROUP BY supplier_id
),
received AS (SELECT purchase_order_id, item_no, sum(net_weight) AS kg FROM past GROUP BY ALL),
expected AS (
    SELECT rm_id, delivery_date + coalesce(delay, 0) AS day, greatest(0, least(quantity, quantity - kg)) AS owed
    FROM known LEFT JOIN received USING (purchase_order_id, item_no) LEFT JOIN usual USING (supplier_id)
    WHERE status = 'open' AND isfinite(quantity) AND quantity > 0
)
SELECT id, coalesce(sum(owed) FILTER (day BETWEEN forecast_start_date AND forecast_end_date), 0) AS predicted_weight
FROM prediction_mapping LEFT JOIN expected USING (rm_id) GROUP BY id
