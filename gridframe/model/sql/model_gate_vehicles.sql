WITH vehicles AS (
    SELECT names[1] AS fuel, names[2] AS item,
           max(text_value) FILTER (param = 'node_type' AND alternative = 'Base' AND period IS NULL AND ts IS NULL)
               AS own_type
    FROM {{store_points}} WHERE dataset = 'transport' AND entity_class = 'commodity__vehicle' GROUP BY ALL
), judged AS (
    SELECT *, item IN (SELECT item FROM model_config WHERE kind = 'vehicle' AND enabled)
          AND fuel IN (SELECT item FROM model_config WHERE kind = 'commodity' AND node_type = 'balance') AS kept
    FROM vehicles
)
SELECT 'vehicle' AS dimension, fuel, item, region_code, kept,
       CASE WHEN kept AND own_type = 'balance' THEN 'link' WHEN kept AND own_type = 'storage' THEN 'unit' END
           AS modelled_as
FROM judged, {{model_markets}}
