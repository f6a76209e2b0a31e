WITH weighed AS (SELECT row_no, rm_id, net_weight FROM receivals WHERE rm_id IS NOT NULL AND isfinite(net_weight))
SELECT row_no, rm_id, net_weight, q1, q3, if(net_weight < q1, 'low', 'high') AS side
FROM weighed
JOIN (SELECT rm_id, quantile_cont(net_weight, 0.25) AS q1,
    quantile_cont(net_weight, 0.75) AS q3 FROM weighed GROUP BY rm_id)
    USING (rm_id)
WHERE net_weight < q1 - 3 * (q3 - q1) OR net_weight > q3 + 3 * (q3 - q1)
