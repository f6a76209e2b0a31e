WITH bookings AS (
    SELECT 'table' AS source, row_no, ticket_no, rm_id, arrival_utc, net_weight, purchase_order_id, item_no FROM timed
    UNION ALL SELECT 'gate', row_no, ticket_no, rm_id, arrival_utc, net_weight, NULL, NULL FROM gate_records
),
kept AS (
    SELECT * REPLACE (CASE WHEN isfinite(net_weight) THEN net_weight END AS net_weight),
           if(ticket_no IS NULL, 1, count(*) OVER (PARTITION BY ticket_no)) AS n_bookings
    FROM bookings
    QUALIFY ticket_no IS NULL OR row_number() OVER (PARTITION BY ticket_no ORDER BY source = 'gate', row_no DESC) = 1
),
weighed AS (
    SELECT ticket_no, min(weighed_at) AS weighed_at,
           any_value(scale_weight ORDER BY weighed_at DESC NULLS LAST, scale_weight DESC) AS scale_weight
    FROM weighings GROUP BY ticket_no
),
filled AS (
    SELECT source, k.row_no, ticket_no, coalesce(k.rm_id, o.rm_id) AS rm_id,
           coalesce(arrival_utc, weighed_at) AS arrival_utc,
           coalesce(net_weight, CASE WHEN isfinite(scale_weight) AND scale_weight > 0 THEN scale_weight END) AS net_weight,
           n_bookings, k.rm_id IS NULL OR k.arrival_utc IS NULL OR k.net_weight IS NULL AS had_gap
    FROM kept k LEFT JOIN order_lines o USING (purchase_order_id, item_no) LEFT JOIN weighed USING (ticket_no)
)
SELECT * EXCLUDE (had_gap),
       CASE WHEN rm_id IS NULL OR arrival_utc IS NULL OR net_weight IS NULL THEN 'incomplete'
            WHEN had_gap THEN 'filled' ELSE 'ok' END AS status
FROM filled
