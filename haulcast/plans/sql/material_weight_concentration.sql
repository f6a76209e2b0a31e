SELECT rm_id, total_weight, row_number() OVER heaviest_first AS weight_rank,
       total_weight / nullif(sum(total_weight) OVER (), 0) AS weight_share,
       sum(total_weight) OVER heaviest_first / nullif(sum(total_weight) OVER (), 0) AS cumulative_share
FROM (SELECT rm_id, coalesce(sum(net_weight), 0) AS total_weight FROM timed WHERE rm_id IS NOT NULL GROUP BY rm_id)
WINDOW heaviest_first AS (ORDER BY -total_weight, rm_id)
