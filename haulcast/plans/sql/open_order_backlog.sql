WITH remainders AS (
    SELECT origin, l.rm_id, delivery_date,
           quantity - coalesce(sum(net_weight) FILTER (arrival_utc < origin), 0) AS remainder
    FROM lines_at_month_starts l LEFT JOIN timed USING (purchase_order_id, item_no)
    WHERE l.rm_id IS NOT NULL AND isfinite(quantity) AND status = 'open'
    GROUP BY origin, purchase_order_id, item_no, l.rm_id, delivery_date, quantity
)
SELECT origin AS snapshot_day, rm_id, count(*) AS n_lines, sum(remainder) AS open_weight,
       coalesce(sum(remainder) FILTER (delivery_date < origin), 0) AS overdue_weight
FROM remainders WHERE remainder > 0 AND NOT isnan(remainder) GROUP BY origin, rm_id
