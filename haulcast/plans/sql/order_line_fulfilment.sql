SELECT purchase_order_id, item_no, l.rm_id, quantity, status, count(r.row_no) AS n_deliveries,
       coalesce(sum(net_weight), 0) AS received_weight, min(arrival_utc) AS first_arrival,
       max(arrival_utc) AS last_arrival,
       CASE WHEN quantity > 0 THEN received_weight / quantity END AS fill_rate
FROM order_lines l LEFT JOIN timed r USING (purchase_order_id, item_no)
GROUP BY purchase_order_id, item_no, l.rm_id, quantity, status
