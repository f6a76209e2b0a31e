WITH resent AS (
    SELECT row_no FROM receivals
    QUALIFY row_number() OVER (
        PARTITION BY rm_id, date_arrival, net_weight, ticket_no, purchase_order_id, item_no, supplier_id,
        receival_status, note
        ORDER BY row_no
    ) > 1
)
SELECT supplier_id, count(*) AS n_rows, count(*) FILTER (rm_id IS NULL) AS n_no_material,
       count(*) FILTER (time_status = 'missing') AS n_missing_time,
       count(*) FILTER (time_status = 'malformed') AS n_malformed_time,
       count(*) FILTER (net_weight IS NULL) AS n_missing_weight,
       count(*) FILTER (net_weight <= 0) AS n_nonpositive_weight,
       count(*) FILTER (purchase_order_id IS NULL OR item_no IS NULL) AS n_no_order, count(resent.row_no) AS n_resent
FROM timed LEFT JOIN resent USING (row_no)
GROUP BY supplier_id
