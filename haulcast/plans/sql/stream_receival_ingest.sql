SELECT row_no, if(time_status = 'malformed', 'quarantine', 'table') AS destination, rm_id, arrival_utc, net_weight,
       CASE WHEN time_status = 'malformed' THEN date_arrival END AS bad_text
FROM timed
