SELECT submission_name, q, count(*) AS n_pairs, avg(greatest(q * d, (q - 1) * d)) AS mean_loss,
       avg(if(d > 0, q * d, 0)) AS under_loss, avg(if(d < 0, (q - 1) * d, 0)) AS over_loss
FROM (SELECT *, unnest([0.2, 0.5, 0.8])::DECIMAL(3, 2) AS q FROM pairs)
GROUP BY submission_name, q
