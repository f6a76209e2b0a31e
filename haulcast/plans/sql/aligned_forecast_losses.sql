SELECT *, CASE WHEN isfinite(weight) AND isfinite(predicted_weight) AND weight >= 0 AND predicted_weight >= 0
               THEN weight - predicted_weight END AS residual,
       greatest(0.2 * residual, -0.8 * residual) AS loss
FROM (
    SELECT submission_name, id, CASE WHEN n_actuals = 1 THEN weight END AS weight, n_predictions,
           CASE WHEN n_predictions = 1 THEN predicted_weight END AS predicted_weight
    FROM aligned
)
