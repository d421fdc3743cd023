WITH members AS (
    SELECT dataset, entity_class, entity, generate_subscripts(names, 1) AS place, unnest(names) AS name,
           unnest(dims) AS dimension
    FROM (SELECT DISTINCT dataset, entity_class, entity, names, dims FROM {{store_points}})
    WHERE dataset IN ('demand', 'power', 'vre', 'hydro', 'gas', 'heat', 'transport', 'industry', 'biomass')
      AND NOT list_contains(dims, 'region')
)
SELECT m.dataset, entity_class AS source_class, entity AS source_entity, region_code,
       string_agg(if(NOT enabled, name, name || '_' || if(dimension = 'commodity', onshore_region, region_code)),
           '|' ORDER BY place)
           AS regional_entity
FROM members m JOIN {{model_select_regions}} ON shore = if(contains(entity, 'wind-off'), 'off', 'on')
LEFT JOIN model_config ON kind = dimension AND item = name
GROUP BY ALL
HAVING count(*) FILTER (NOT enabled AND dimension <> 'commodity') = 0
