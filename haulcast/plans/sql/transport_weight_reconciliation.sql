WITH weighed AS (
    SELECT ticket_no, count(*) AS n_weighings,
           any_value(scale_weight ORDER BY weighed_at DESC NULLS LAST, scale_weight DESC) AS scale_weight
    FROM (SELECT DISTINCT * FROM weighings WHERE ticket_no IS NOT NULL) GROUP BY ticket_no
),
booked AS (SELECT * FROM timed QUALIFY row_no = max(row_no) OVER (PARTITION BY ticket_no))
SELECT ticket_no, n_weighings, scale_weight, net_weight AS booked_weight,
       if(isnan(net_weight - scale_weight), NULL, net_weight - scale_weight) AS difference,
       CASE WHEN row_no IS NULL THEN 'no_receival' WHEN difference IS NULL THEN 'no_weight'
            WHEN abs(difference) > 50 THEN 'mismatch' ELSE 'ok' END AS status
FROM weighed LEFT JOIN booked USING (ticket_no)
