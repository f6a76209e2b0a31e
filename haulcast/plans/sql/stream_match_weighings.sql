SELECT row_no, ticket_no, arrival_utc, weighed_at, net_weight, scale_weight
FROM timed JOIN weighings USING (ticket_no)
WHERE weighed_at BETWEEN arrival_utc - INTERVAL 2 HOUR AND arrival_utc + INTERVAL 2 HOUR
