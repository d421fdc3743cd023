WITH features AS (
    SELECT * FROM geo_regions WHERE geo_level IN ('market', 'sea_basin')
    QUALIFY row_number() OVER (PARTITION BY region_code ORDER BY feature_id) = 1
), landed AS (
    SELECT region_code, if(geo_level = 'market', 'on', 'off') AS shore, country, if(geo_level = 'market', region_code,
           (SELECT arg_min(target_code, row_id) FROM crosswalk
            WHERE source_level = 'sea_basin' AND target_level = 'market' AND source_code = region_code))
                AS onshore_region
    FROM features WHERE country IN (SELECT item FROM model_config WHERE kind = 'country' AND enabled)
)
SELECT * FROM landed WHERE onshore_region IS NOT NULL
