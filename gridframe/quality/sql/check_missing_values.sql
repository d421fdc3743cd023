WITH points AS (
    SELECT *, (amount IS NULL OR isnan(amount)) AND text_value IS NULL AS missing FROM {{store_points}}
    WHERE param IS NOT NULL
)
SELECT dataset, entity_class, entity, param, count(*) FILTER (missing) AS missing_points, count(*) AS total_points,
       string_agg(DISTINCT period, ',' ORDER BY period) FILTER (missing) AS missing_periods
FROM points GROUP BY ALL HAVING bool_or(missing)
