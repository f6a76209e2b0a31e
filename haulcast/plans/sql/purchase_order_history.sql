WITH instants AS (
    SELECT * FROM versions WHERE modified_at IS NOT NULL
    QUALIFY row_no = max(row_no) OVER (PARTITION BY purchase_order_id, item_no, modified_at)
),
changes AS (
    SELECT * FROM instants
    WINDOW line AS (PARTITION BY purchase_order_id, item_no ORDER BY modified_at)
    QUALIFY row_number() OVER line = 1
        OR rm_id IS DISTINCT FROM lag(rm_id) OVER line OR quantity IS DISTINCT FROM lag(quantity) OVER line
        OR delivery_date IS DISTINCT FROM lag(delivery_date) OVER line OR status IS DISTINCT FROM lag(status) OVER line
)
SELECT purchase_order_id, item_no, (row_number() OVER by_time)::INT AS version_no, rm_id, quantity, delivery_date,
       status,
       modified_at AS valid_from, lead(modified_at) OVER by_time AS valid_to
FROM changes
WINDOW by_time AS (PARTITION BY purchase_order_id, item_no ORDER BY modified_at)
