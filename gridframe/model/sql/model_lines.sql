-- The stored lines that enter the model.
WITH markets AS {{model_markets}},
lines AS (
    SELECT dataset, entity, names[1] AS a, names[2] AS commodity, names[3] AS b,
           count(*) FILTER (param = 'potentials' AND alternative = 'Base') > 0 AS expandable
    FROM {{store_points}}
    WHERE dataset IN ('transmission', 'gas_grid', 'cargo') AND entity_class = 'region__commodity__region' GROUP BY ALL
), placed AS (SELECT *, a IN (FROM markets) AS a_inside, b IN (FROM markets) AS b_inside FROM lines)
SELECT placed.* FROM placed
JOIN model_config n ON n.kind = 'network' AND n.item = commodity AND n.enabled
JOIN model_config c ON c.kind = 'commodity' AND c.item = commodity AND c.enabled AND c.node_type = 'balance'
WHERE a_inside::INT + b_inside::INT >= if(n.cross_border, 1, 2)
