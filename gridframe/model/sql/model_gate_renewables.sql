WITH places AS (
    SELECT DISTINCT dataset, entity_class AS dimension, elements AS item, region_code
    FROM sector_store JOIN {{model_select_regions}} ON shore = if(contains(elements, 'wind-off'), 'off', 'on')
    WHERE dataset = 'vre' AND entity_class IN ('technology', 'technology_type')
), facts AS (
    SELECT dimension, item, region_code,
           count(*) FILTER (entity_class = 'technology_type__region' AND param = 'potential') > 0 AS has_potential,
           count(*) FILTER (param = 'profile_limit_upper') > 0 AS has_profile,
           coalesce(sum(by_area) FILTER (param = 'units_existing'), 0) AS existing
    FROM places LEFT JOIN {{regional_points}} USING (dataset, dimension, item, region_code) GROUP BY ALL
)
SELECT dimension, item, region_code, if(dimension = 'technology_type', has_potential,
    has_profile
    AND EXISTS (FROM facts family JOIN sector_store ON dataset = 'vre' AND entity_class = 'technology_type__technology'
                WHERE family.has_potential AND family.region_code = f.region_code
                    AND elements = family.item || '|' || f.item)
    AND NOT EXISTS (FROM model_config c WHERE kind = 'technology' AND c.item = f.item
                      AND (NOT enabled OR investment_method = 'not_allowed' AND existing = 0))) AS kept
FROM facts f
