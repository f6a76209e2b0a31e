SELECT a.submission_name AS name_a, b.submission_name AS name_b, count(*) AS n_shared,
       avg(a.loss) AS score_a, avg(b.loss) AS score_b,
       count(*) FILTER (b.loss - a.loss > 0.000001) AS n_a_better,
       count(*) FILTER (a.loss - b.loss > 0.000001) AS n_b_better,
       CASE WHEN min(a.d) < max(a.d) AND min(b.d) < max(b.d) THEN corr(a.d, b.d) END AS residual_correlation
FROM pairs a JOIN pairs b ON a.id = b.id AND a.submission_name < b.submission_name
GROUP BY name_a, name_b
