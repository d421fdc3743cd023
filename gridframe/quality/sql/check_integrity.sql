WITH points AS (SELECT * FROM {{store_points}} WHERE dataset NOT IN ('draft', 'power_edits')),
declared AS (SELECT dataset, source_class AS entity_class, source_param AS param FROM model_config
    WHERE kind = 'declared'),
members AS (
    SELECT DISTINCT dataset, entity_class, entity, unnest(names) AS name, unnest(dims) AS dimension FROM points
    WHERE len(names) > 1
)
SELECT dataset, entity_class, elements AS entity, 'duplicate_key' AS problem, param AS detail
FROM sector_store WHERE dataset NOT IN ('draft', 'power_edits')
GROUP BY dataset, entity_class, elements, param, alternative, plan_period, ts HAVING count(*) > 1
UNION
SELECT dataset, entity_class, entity, 'undeclared_class', NULL FROM points
ANTI JOIN declared USING (dataset, entity_class)
UNION
SELECT dataset, entity_class, entity, 'undeclared_param', param
FROM (FROM points SEMI JOIN declared USING (dataset, entity_class))
ANTI JOIN declared USING (dataset, entity_class, param)
WHERE param IS NOT NULL
UNION
SELECT dataset, entity_class, entity, 'unknown_element', name FROM members m
WHERE name IS NOT NULL AND CASE WHEN dimension = 'region' THEN name NOT IN (SELECT region_code FROM geo_regions)
    ELSE NOT EXISTS (FROM points p
        WHERE p.dataset = m.dataset AND p.entity_class = m.dimension AND p.entity = m.name) END
