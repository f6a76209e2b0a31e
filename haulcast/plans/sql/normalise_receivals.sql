SELECT row_no, rm_id, arrival_utc, date_trunc('month', arrival_day)::DATE AS arrival_month, net_weight, time_status
FROM timed
