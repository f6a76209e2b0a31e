SELECT row_no, rm_id, arrival_utc, net_weight
FROM timed
WHERE arrival_utc >= '2014-01-01' AND arrival_utc < '2014-05-31'
