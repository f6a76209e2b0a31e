WITH transporters AS (
    SELECT ticket_no, transporter_name FROM transportation
    QUALIFY row_number() OVER (PARTITION BY ticket_no ORDER BY weighed_at DESC NULLS LAST,
        transporter_name NULLS LAST) = 1
)
SELECT r.row_no, r.rm_id, arrival_utc, net_weight, quantity, delivery_date,
       (arrival_day - delivery_date)::INT AS days_late, alloy, format_type, transporter_name
FROM timed r
LEFT JOIN order_lines USING (purchase_order_id, item_no)
LEFT JOIN current_materials m ON m.rm_id = r.rm_id
LEFT JOIN transporters USING (ticket_no)
