SELECT fuel, technology, plant_set, coalesce(mapped_type, 'unknown') AS mapped_type, count(*) AS plant_count,
       coalesce(sum(capacity_mw) FILTER (isfinite(capacity_mw)), 0) AS capacity_mw
FROM {{typed_plants}}
GROUP BY ALL
