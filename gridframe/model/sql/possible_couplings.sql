-- The links that each draft node would get if it were balanced.
WITH grid AS (
    SELECT DISTINCT commodity, target, target[:2] AS country
    FROM (SELECT commodity, unnest([a, b]) AS target, unnest([a_inside, b_inside]) AS inside FROM {{model_lines}})
    WHERE inside
), nodes AS (
    SELECT regexp_extract(entity, '^([^_]*)_(.*)$', 1) AS commodity,
           regexp_extract(entity, '^([^_]*)_(.*)$', 2) AS region,
           region[:2] AS country
    FROM (SELECT DISTINCT entity FROM {{store_points}} WHERE dataset = 'draft' AND entity_class = 'node')
), targets AS (
    SELECT commodity, region, coalesce(target, country) AS target, grid.target IS NULL AS hub
    FROM nodes LEFT JOIN grid USING (commodity, country)
    WHERE commodity IN (SELECT item FROM model_config WHERE kind = 'network')
      AND commodity IN (SELECT item FROM model_config WHERE kind = 'commodity' AND enabled)
)
SELECT region || '_' || commodity || '_' || target AS link, commodity || '_' || unnest([region, target]) AS from_node,
       commodity || '_' || unnest([target, region]) AS to_node, hub, 1::DOUBLE AS efficiency,
       commodity || '_' || region AS node
FROM targets SEMI JOIN crosswalk ON source_code = region AND target_code = target
WHERE region <> target
