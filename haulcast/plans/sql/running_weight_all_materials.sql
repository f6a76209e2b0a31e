SELECT row_no, rm_id, row_number() OVER so_far AS seq, arrival_utc, net_weight,
       CASE WHEN net_weight IS NOT NULL THEN sum(net_weight) OVER so_far END AS cumsum_weight
FROM timed
WHERE rm_id IS NOT NULL
WINDOW so_far AS (PARTITION BY rm_id ORDER BY arrival_utc NULLS LAST, row_no)
