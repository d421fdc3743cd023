WITH judged AS (SELECT DISTINCT source_level, target_level FROM crosswalk
    WHERE NOT isnan(population) OR NOT isnan(area)),
sources AS (SELECT DISTINCT judged.*, region_code AS source_code FROM judged
    JOIN geo_regions ON geo_level = source_level),
totals AS (
    SELECT source_level, target_level, source_code, count(target_code) AS targets,
           sum(if(isfinite(population), population, 0)) AS population, sum(if(isfinite(area), area, 0)) AS area
    FROM sources LEFT JOIN {{crosswalk_links}} USING (source_level, target_level, source_code) GROUP BY ALL
)
SELECT * FROM totals WHERE greatest(abs(population - 1), abs(area - 1)) > 0.005
