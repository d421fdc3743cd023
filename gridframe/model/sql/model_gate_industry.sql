WITH points AS (SELECT * FROM {{store_points}} WHERE dataset = 'industry'),
routes AS (
    SELECT DISTINCT entity AS item, (SELECT min(o.names[2]) FROM points o
        WHERE o.entity_class = 'technology__to_commodity' AND o.names[1] = t.entity AND o.names[2] <> 'CO2') AS product
    FROM points t WHERE entity_class = 'technology'
), orders AS (
    SELECT item AS product, region_code, sum(by_population) AS demand FROM {{regional_points}}
    WHERE dataset = 'industry' AND entity_class = 'commodity__region' AND param = 'demand' GROUP BY ALL
)
SELECT 'technology' AS dimension, item, region_code, product, coalesce(demand, 0) AS demand,
       coalesce(demand, 0) <> 0 OR EXISTS (
           FROM points JOIN model_config c ON kind = 'commodity' AND c.item = names[1] AND node_type = 'balance'
           WHERE entity_class = 'commodity__to_technology' AND names[1] = places.product) AS kept
FROM (FROM routes, {{model_markets}}) places LEFT JOIN orders USING (product, region_code)
