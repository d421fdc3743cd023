WITH places AS (
    SELECT * FROM {{model_markets}}, (
        SELECT DISTINCT dataset, entity_class AS dimension, elements AS item FROM sector_store
        WHERE dataset = 'hydro' AND entity_class IN ('technology', 'storage'))
), sums AS (
    SELECT dimension, item, region_code, coalesce(sum(by_area) FILTER (
        entity_class IN ('technology__to_commodity__region', 'technology__to_storage__region') AND param = 'capacity'
        OR entity_class = 'storage__region' AND param = 'storage_capacity'), 0) AS existing
    FROM places LEFT JOIN {{regional_points}} USING (dataset, dimension, item, region_code) GROUP BY ALL
)
SELECT *, existing <> 0 AS kept FROM sums
