SELECT row_no, rm_id, 'RM ID ' || rm_id AS series_label, row_number() OVER so_far AS seq, arrival_utc,
       strftime(arrival_utc, '%b %d') AS date_label, net_weight,
       CASE WHEN net_weight IS NOT NULL THEN sum(net_weight) OVER so_far END AS cumsum_weight
FROM season
WHERE rm_id IN (SELECT rm_id FROM season_leaders)
WINDOW so_far AS (PARTITION BY rm_id ORDER BY arrival_utc, row_no)
