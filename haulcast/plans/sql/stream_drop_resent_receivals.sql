SELECT DISTINCT ticket_no, rm_id, arrival_utc, net_weight FROM timed WHERE ticket_no IS NOT NULL
UNION ALL
SELECT ticket_no, rm_id, arrival_utc, net_weight FROM timed WHERE ticket_no IS NULL
