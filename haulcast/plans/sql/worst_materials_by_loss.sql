SELECT submission_name, rm_id,
       (row_number() OVER (PARTITION BY submission_name ORDER BY round(sum(loss), 6) DESC, rm_id))::INT AS loss_rank,
       sum(loss) AS total_loss, sum(if(d < 0, loss, 0)) AS over_loss,
       sum(loss) / nullif(sum(sum(loss)) OVER (PARTITION BY submission_name), 0) AS loss_share
FROM pairs JOIN prediction_mapping USING (id)
GROUP BY submission_name, rm_id
QUALIFY loss_rank <= 10
