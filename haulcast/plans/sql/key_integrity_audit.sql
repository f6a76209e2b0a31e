WITH children(link, a, b) AS (
    SELECT 'receival_material', rm_id, 0 FROM receivals
    UNION ALL SELECT 'receival_order', purchase_order_id, item_no FROM receivals
    UNION ALL SELECT 'order_material', rm_id, 0 FROM purchase_orders
    UNION ALL SELECT 'transport_receival', ticket_no, 0 FROM transportation
    UNION ALL SELECT 'mapping_receival', rm_id, 0 FROM prediction_mapping
    UNION ALL SELECT 'solution_mapping', id, 0 FROM solution
),
parents(link, a, b) AS (
    SELECT 'receival_material', rm_id, 0 FROM materials
    UNION SELECT 'receival_order', purchase_order_id, item_no FROM purchase_orders
    UNION SELECT 'order_material', rm_id, 0 FROM materials
    UNION SELECT 'transport_receival', ticket_no, 0 FROM receivals
    UNION SELECT 'mapping_receival', rm_id, 0 FROM receivals
    UNION SELECT 'solution_mapping', id, 0 FROM prediction_mapping
),
checked AS (
    SELECT c.*, c.a IS NULL OR c.b IS NULL AS is_null, NOT is_null AND p.link IS NULL AS is_orphan
    FROM children c LEFT JOIN parents p USING (link, a, b)
),
links AS (
    SELECT unnest(['receival_material', 'receival_order', 'order_material', 'transport_receival',
                   'mapping_receival', 'solution_mapping']) AS link
)
SELECT link, count(is_null) AS n_rows, count(*) FILTER (is_null) AS n_null_key,
       count(*) FILTER (is_orphan) AS n_orphan_rows, count(DISTINCT (a, b)) FILTER (is_orphan) AS n_orphan_keys
FROM links LEFT JOIN checked USING (link) GROUP BY link
