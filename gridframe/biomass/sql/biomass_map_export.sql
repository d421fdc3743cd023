SELECT feature_id, row_number() OVER (ORDER BY feature_id) AS feature_no, region_code, quantity, cost, geojson
FROM geo_regions JOIN {{biomass_rollup_export}} USING (geo_level, region_code)
WHERE geo_level = 'nuts3' AND scenario = 'high' AND main_category = 'agriculture' AND quantity <> 0
    AND geojson IS NOT NULL
