WITH links AS {{model_select_network}}
SELECT dataset, 'link' AS entity_class, replace(entity, '|', '_') AS entity,
       if(param = 'potentials', 'links_max_cumulative', param) AS param, alternative, period, ts, amount, text_value
FROM {{store_points}} SEMI JOIN {{model_lines}} USING (dataset, entity)
WHERE if(dataset = 'cargo', param = 'operational_cost',
         param IN ('links_existing', 'potentials', 'investment_cost', 'lifetime', 'retirement_method'))
UNION
SELECT dataset, 'node__link__node', from_node || '|' || link || '|' || to_node,
       unnest(if(dataset = 'cargo', ['efficiency'], ['efficiency', 'capacity'])), 'Base', NULL, NULL, 1, NULL FROM links
UNION
SELECT dataset, 'link', link, 'investment_method', 'Base', NULL, NULL, NULL, investment_method FROM links
WHERE dataset <> 'cargo'
UNION
SELECT dataset, 'node', outside_node, 'node_type', 'Base', NULL, NULL, NULL, 'commodity' FROM links
WHERE outside_node IS NOT NULL
