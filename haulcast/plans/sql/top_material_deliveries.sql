SELECT row_no, rm_id, arrival_utc, net_weight, supplier_id, weight_rank
FROM season JOIN season_leaders USING (rm_id)
