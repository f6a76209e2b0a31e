WITH known AS (
    SELECT * FROM (SELECT DISTINCT forecast_start_date FROM prediction_mapping)
    JOIN versions ON modified_at < forecast_start_date
    QUALIFY row_number() OVER (PARTITION BY forecast_start_date, purchase_order_id, item_no ORDER BY modified_at DESC,
        row_no DESC) = 1
),
ordered AS (
    SELECT id,
           sum(quantity) FILTER (status = 'open' AND delivery_date BETWEEN forecast_start_date AND forecast_end_date)
               AS still_open,
           sum(quantity) FILTER (forecast_start_date - delivery_date BETWEEN 1 AND 365) AS was_due
    FROM prediction_mapping
    LEFT JOIN (SELECT * FROM known WHERE isfinite(quantity) AND quantity > 0) USING (rm_id, forecast_start_date)
    GROUP BY id
),
delivered AS (
    SELECT id, coalesce(sum(kg) FILTER (forecast_start_date - arrival_day BETWEEN 1 AND 365), 0) AS came
    FROM prediction_mapping LEFT JOIN deliveries USING (rm_id) GROUP BY id
)
SELECT id, coalesce(still_open, 0) AS open_weight, greatest(0, least(1, coalesce(came / was_due, 1))) AS fill_rate,
       open_weight * fill_rate AS predicted_weight
FROM ordered JOIN delivered USING (id)
