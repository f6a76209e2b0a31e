SELECT id, count(v.predicted_weight)::INT AS n_votes, coalesce(median(v.predicted_weight), 0) AS predicted_weight,
       min(v.predicted_weight) AS lowest, max(v.predicted_weight) AS highest
FROM prediction_mapping LEFT JOIN votes v USING (id) GROUP BY id
