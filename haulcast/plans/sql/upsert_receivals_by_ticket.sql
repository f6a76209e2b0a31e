SELECT row_no, ticket_no, rm_id, arrival_utc, net_weight, min(row_no) OVER ticket AS first_row_no
FROM timed
WINDOW ticket AS (PARTITION BY ticket_no, CASE WHEN ticket_no IS NULL THEN row_no END)
QUALIFY row_no = max(row_no) OVER ticket
