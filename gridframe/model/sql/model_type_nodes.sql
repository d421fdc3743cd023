WITH points AS {{store_points}},
touched AS (
    SELECT unnest(names) AS name, unnest(dims) AS dimension FROM points
    WHERE dataset = 'draft' AND entity_class IN ('node__to_unit', 'unit__to_node', 'node__link__node')
), typed AS (
    SELECT entity AS node, split_part(entity, '_', 1) AS commodity, coalesce(
        max(text_value) FILTER (param = 'node_type' AND alternative = 'Base' AND period IS NULL AND ts IS NULL),
        max(node_type), 'balance') AS kind
    FROM points p LEFT JOIN model_config c ON c.kind = 'commodity' AND item = split_part(entity, '_', 1)
    WHERE p.dataset = 'draft' AND entity_class = 'node'
        AND entity IN (SELECT name FROM touched WHERE dimension = 'node')
    GROUP BY ALL
)
SELECT node, 'node_type' AS param, 'Base' AS alternative, NULL::VARCHAR AS period, NULL::DOUBLE AS amount,
       kind AS text_value FROM typed
UNION ALL
SELECT node, param, alternative, period, amount, NULL FROM typed
JOIN points ON dataset = 'commodities' AND entity = commodity
WHERE kind = 'commodity' AND param IN ('commodity_price', 'co2_content') AND ts IS NULL AND isfinite(amount)
