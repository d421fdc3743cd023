WITH nodes AS {{model_type_nodes}},
offers AS (
    SELECT *, 1 AS rank FROM {{model_rescale_units}} WHERE entity_class <> 'node' OR entity IN (SELECT node FROM nodes)
    UNION ALL
    SELECT 'node', node, param, alternative, period, NULL, amount * if(param = 'commodity_price', 0.001, 1), text_value,
           0 FROM nodes
    UNION ALL
    SELECT 'node__link__node', from_node || '|' || link || '|' || to_node, 'efficiency', 'Base', NULL, NULL, 1, NULL, 0
    FROM {{possible_couplings}} WHERE node IN (SELECT node FROM nodes WHERE text_value = 'balance')
    UNION ALL
    SELECT 'set', 'atmosphere', 'co2_max_cumulative', 'Base', unnest(['y2030', 'y2040', 'y2050']), NULL,
           unnest([2200000, 550000, 0]), NULL, 0
)
SELECT * EXCLUDE (rank) FROM offers
QUALIFY row_number() OVER (PARTITION BY entity_class, entity, param, alternative, period, ts ORDER BY rank) = 1
