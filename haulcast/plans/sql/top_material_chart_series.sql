SELECT rm_id, weight_rank, 'RM ID ' || rm_id AS series_label, total_weight,
       list({'arrival_day': arrival_day, 'date_label': strftime(arrival_day, '%b %d'), 'cumsum_weight': cumsum_weight}
            ORDER BY arrival_day) AS points
FROM season_curves JOIN season_leaders USING (rm_id, weight_rank)
GROUP BY rm_id, weight_rank, total_weight
