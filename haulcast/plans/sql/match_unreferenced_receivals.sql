SELECT r.row_no, l.purchase_order_id AS matched_order_id, l.item_no AS matched_item_no,
       (arrival_day - delivery_date)::INT AS days_late
FROM (SELECT * FROM timed ANTI JOIN order_lines USING (purchase_order_id, item_no)) r
LEFT JOIN (SELECT * FROM order_lines WHERE status IS DISTINCT FROM 'cancelled') l
    ON l.rm_id = r.rm_id AND l.supplier_id = r.supplier_id AND delivery_date BETWEEN arrival_day - 30
        AND arrival_day + 30
QUALIFY row_number() OVER (PARTITION BY r.row_no ORDER BY abs(days_late), delivery_date, l.purchase_order_id,
    l.item_no) = 1
