SELECT purchase_order_id, item_no, row_no, rm_id, supplier_id, quantity, delivery_date, status, modified_at
FROM order_lines
