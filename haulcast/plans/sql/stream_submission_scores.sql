WITH seen AS (
    SELECT submission_name, count(*) AS n_rows, count(DISTINCT t.id) AS n_seen,
           (SELECT count(*) FROM targets) AS n_targets
    FROM submissions LEFT JOIN targets t USING (id) GROUP BY submission_name
)
SELECT submission_name, n_rows, count(loss) AS n_scored, n_targets - n_seen AS n_pending,
       avg(loss) AS provisional_score,
       n_targets > 0 AND n_scored = n_targets AS complete
FROM seen LEFT JOIN pairs USING (submission_name)
GROUP BY submission_name, n_rows, n_seen, n_targets
