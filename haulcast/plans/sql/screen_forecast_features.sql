WITH cells AS MATERIALIZED (
    SELECT origin, feature, CASE WHEN isfinite(value) THEN round(value, 3) END AS x,
           CASE WHEN isfinite(target_weight) THEN round(target_weight, 3) END AS y
    FROM (
        SELECT origin, target_weight,
               unnest(['weight_30d', 'weight_90d', 'weight_365d', 'days_idle', 'ordered_weight']) AS feature,
               unnest([weight_30d, weight_90d, weight_365d, days_idle, ordered_weight]) AS value
        FROM feature_rows
    )
),
ranked AS (
    SELECT origin, feature,
           rank() OVER (PARTITION BY origin, feature ORDER BY x)
               + (count(*) OVER (PARTITION BY origin, feature, x) - 1) / 2 AS x_rank,
           rank() OVER (PARTITION BY origin, feature ORDER BY y)
               + (count(*) OVER (PARTITION BY origin, feature, y) - 1) / 2 AS y_rank
    FROM cells WHERE x IS NOT NULL AND y IS NOT NULL
),
correlations AS (
    SELECT origin, feature, corr(x_rank, y_rank) AS target_correlation FROM ranked
    GROUP BY ALL HAVING min(x_rank) < max(x_rank) AND min(y_rank) < max(y_rank)
),
two_years AS (
    SELECT origin, feature, x, 1 AS is_now FROM cells WHERE x IS NOT NULL
    UNION ALL SELECT (origin + INTERVAL 1 YEAR)::DATE, feature, x, 0 FROM cells WHERE x IS NOT NULL
),
shares AS (
    SELECT origin, feature, sum(is_now) OVER up_to / nullif(sum(is_now) OVER whole, 0) AS share_now,
           sum(1 - is_now) OVER up_to / nullif(sum(1 - is_now) OVER whole, 0) AS share_before
    FROM two_years WINDOW whole AS (PARTITION BY origin, feature), up_to AS (PARTITION BY origin, feature ORDER BY x)
),
drifts AS (SELECT origin, feature, max(abs(share_now - share_before)) AS drift FROM shares GROUP BY ALL)
SELECT * FROM (SELECT origin, feature, count(x) AS n_materials FROM cells GROUP BY ALL)
LEFT JOIN correlations USING (origin, feature) LEFT JOIN drifts USING (origin, feature)
