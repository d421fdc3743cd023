SELECT stage, geo_level, item, region_code, param, period, amount FROM (
    SELECT 'industry_routes' AS stage, * FROM {{industry_routes}}
    UNION ALL BY NAME SELECT 'industry_regions' AS stage, * FROM {{industry_regions}}
)
