-- The markets of the chosen countries.
SELECT DISTINCT region_code FROM geo_regions
WHERE geo_level = 'market' AND country IN (SELECT item FROM model_config WHERE kind = 'country' AND enabled)
