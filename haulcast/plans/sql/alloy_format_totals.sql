SELECT (3 - grouping(arrival_year) - grouping(alloy) - grouping(format_type))::INT AS detail_level,
       arrival_year, alloy, format_type,
       count(*) AS n_deliveries, count(DISTINCT rm_id) AS n_materials, sum(kg) AS total_weight
FROM (
    SELECT rm_id, kg, year(arrival_day)::INT AS arrival_year,
           coalesce(nullif(upper(trim(alloy, ' ')), ''), 'UNKNOWN') AS alloy,
           coalesce(nullif(upper(trim(format_type, ' ')), ''), 'UNKNOWN') AS format_type
    FROM deliveries LEFT JOIN current_materials USING (rm_id)
)
GROUP BY ROLLUP (arrival_year, alloy, format_type)
HAVING count(*) > 0
