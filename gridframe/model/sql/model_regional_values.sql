WITH links AS (SELECT *, count(*) OVER (PARTITION BY target_code) AS n FROM {{crosswalk_links}}
    WHERE route = 'to_model'),
terms AS (
    SELECT t.*, alternative, period, ts, amount * CASE weight
        WHEN 'population' THEN population WHEN 'area' THEN area WHEN 'capacity' THEN capacity
        WHEN 'potential' THEN if(contains(source_entity, 'existing'), capacity, potential) ELSE 1 / n END AS term
    FROM {{rule_targets}} t JOIN links ON target_code = region_code
    JOIN {{store_points}} s ON s.dataset = t.dataset AND entity_class = source_class || '__region'
                           AND entity = source_entity || '|' || source_code AND s.param = source_param
    WHERE kind = 'regional'
)
SELECT rule_name, dataset, source_class, source_entity, region_code, target_class, target_entity, target_param AS param,
       alternative, period, ts, sum(term) AS amount
FROM terms WHERE isfinite(term) GROUP BY ALL
