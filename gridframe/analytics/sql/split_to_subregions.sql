SELECT dataset, series, target_code, ts, sum(amount * if(dataset = 'heat', 1, population)) AS amount
FROM {{first_readings}} JOIN {{crosswalk_links}} ON route = 'zone_to_nuts2' AND source_code = region_code
WHERE dataset = 'heat' OR dataset = 'demand' AND isfinite(population)
GROUP BY ALL
