WITH facts AS (SELECT *, if(isfinite(quantity), quantity, 0) AS q, if(isfinite(cost), cost, 0) AS c
    FROM biomass_release)
SELECT scenario, main_category, geo_level, region_code, sum(q) AS quantity, sum(q * c) / nullif(sum(q), 0) AS cost
FROM (UNPIVOT facts ON nuts0, nuts1, nuts2, nuts3, bidding_zone INTO NAME geo_level VALUE region_code)
GROUP BY ALL
