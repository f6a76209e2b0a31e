WITH running AS (
    SELECT purchase_order_id, item_no, quantity, arrival_utc AS completed_at, r.row_no,
           sum(coalesce(net_weight, 0)) OVER (PARTITION BY purchase_order_id, item_no ORDER BY arrival_utc, r.row_no)
               AS weight_at_completion
    FROM order_lines JOIN timed r USING (purchase_order_id, item_no)
    WHERE isfinite(quantity) AND quantity > 0 AND arrival_utc IS NOT NULL
)
SELECT * FROM running
WHERE weight_at_completion >= quantity AND NOT isnan(weight_at_completion)
QUALIFY row_number() OVER (PARTITION BY purchase_order_id, item_no ORDER BY completed_at, row_no) = 1
