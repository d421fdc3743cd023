WITH places AS (
    SELECT * FROM {{model_markets}}, (
        SELECT DISTINCT dataset, entity_class AS dimension, elements AS item FROM sector_store
        WHERE entity_class = 'technology' AND dataset IN ('power', 'gas', 'heat') OR entity_class = 'storage'
            AND dataset = 'gas')
), sums AS (
    SELECT dataset, dimension, item, region_code, coalesce(sum(if(dataset = 'heat', by_population, by_area)) FILTER (
        entity_class = 'technology__region' AND param = 'units_existing'
        OR entity_class = 'storage__region' AND param = 'storages_existing'), 0) AS existing
    FROM places LEFT JOIN {{regional_points}} USING (dataset, dimension, item, region_code) GROUP BY ALL
)
SELECT *, NOT EXISTS (FROM model_config c WHERE kind = dimension AND c.item = sums.item
                        AND (NOT enabled OR investment_method = 'not_allowed' AND existing = 0)) AS kept
FROM sums
