-- Each finite regional point once per model region that its zone feeds.
SELECT dataset, entity_class, param, dims[1] AS dimension, names[1] AS item, target_code AS region_code,
       if(isfinite(area), area * amount, 0) AS by_area,
       if(isfinite(population), population * amount, 0) AS by_population
FROM {{store_points}} JOIN {{crosswalk_links}} ON route = 'to_model' AND source_code = names[-1]
WHERE dims[-1] = 'region' AND isfinite(amount)
