WITH parents AS (
    SELECT source_code, arg_min(target_code, row_id) AS country FROM crosswalk
    WHERE source_level = 'market' AND target_level = 'country' GROUP BY ALL
), points AS (
    SELECT dataset, entity, a.country AS from_code, names[2] AS commodity, b.country AS to_code, param, alternative,
           period, ts, if(isfinite(amount), amount, NULL) AS number,
           count(*) FILTER (param = 'potentials') OVER (PARTITION BY dataset, entity) = 0 AS is_fixed
    FROM {{store_points}} JOIN parents a ON a.source_code = names[1] JOIN parents b ON b.source_code = names[3]
    WHERE dataset IN ('transmission', 'gas_grid', 'cargo') AND entity_class = 'region__commodity__region'
      AND len(names) = 3 AND a.country <> b.country
), links AS (
    SELECT dataset, from_code, commodity, to_code, count(DISTINCT entity) AS edge_count,
           sum(number) FILTER (is_fixed AND param = 'links_existing' AND alternative = 'Base' AND period = 'y2030')
               AS fixed
    FROM points GROUP BY ALL
)
SELECT dataset, from_code, commodity, to_code, param, alternative, period, ts,
       CASE param WHEN 'links_existing' THEN sum(number)
                  WHEN 'potentials' THEN sum(number) + coalesce(any_value(fixed), 0) ELSE avg(number) END AS amount,
       edge_count
FROM points JOIN links USING (dataset, from_code, commodity, to_code)
GROUP BY dataset, from_code, commodity, to_code, param, alternative, period, ts, edge_count
