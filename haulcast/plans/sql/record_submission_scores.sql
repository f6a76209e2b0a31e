WITH scores AS (
    SELECT submission_name, avg(greatest(0.2 * (weight - predicted_weight), -0.8 * (weight - predicted_weight)))
               AS score
    FROM aligned GROUP BY submission_name
    HAVING count(*) = count(*) FILTER (
        n_actuals = 1 AND n_predictions = 1 AND isfinite(weight) AND isfinite(predicted_weight)
        AND weight >= 0 AND predicted_weight >= 0
    )
),
entries AS (
    SELECT * FROM (SELECT submission_name FROM submissions UNION SELECT submission_name FROM submission_notes)
    LEFT JOIN submission_notes USING (submission_name)
    LEFT JOIN scores USING (submission_name)
)
SELECT submission_name, submitted_at, model_family, notes, score,
       CASE WHEN score IS NOT NULL THEN 1 + (SELECT count(*) FROM entries o WHERE e.score - o.score > 0.000001) END::INT
           AS score_rank,
       (SELECT min(score) FROM entries o WHERE o.submitted_at <= e.submitted_at) AS best_so_far
FROM entries e
