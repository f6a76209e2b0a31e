SELECT submission_name, (forecast_end_date - forecast_start_date + 1)::INT AS horizon_days, count(*) AS n_pairs,
       avg(loss) AS mean_loss, avg(weight) AS mean_actual, avg(predicted_weight) AS mean_predicted,
       avg((weight < predicted_weight)::INT) AS share_below, avg((weight <= predicted_weight)::INT) AS share_at_or_below
FROM pairs JOIN prediction_mapping USING (id)
GROUP BY ALL
