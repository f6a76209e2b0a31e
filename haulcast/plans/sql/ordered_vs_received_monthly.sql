WITH due AS (
    SELECT rm_id, date_trunc('month', delivery_date)::DATE AS month_start, sum(quantity) AS ordered
    FROM order_lines
    WHERE rm_id IS NOT NULL AND delivery_date IS NOT NULL AND isfinite(quantity) AND quantity > 0
        AND status IS DISTINCT FROM 'cancelled'
    GROUP BY ALL
),
delivered AS (
    SELECT rm_id, date_trunc('month', arrival_day)::DATE AS month_start,
           sum(kg) AS received FROM deliveries GROUP BY ALL
)
SELECT rm_id, month_start, coalesce(ordered, 0) AS ordered_weight, coalesce(received, 0) AS received_weight,
       sum(coalesce(ordered, 0) - coalesce(received, 0)) OVER (PARTITION BY rm_id ORDER BY month_start)
           AS cumulative_shortfall
FROM due FULL JOIN delivered USING (rm_id, month_start)
