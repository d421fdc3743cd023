-- Every point against every edge of each ring whose bounding box holds it.
WITH shapes AS (
    SELECT feature_id, geo_level, region_code, CASE geojson ->> 'type'
        WHEN 'Polygon' THEN [TRY_CAST(geojson -> 'coordinates' AS DOUBLE[][][])]
        WHEN 'MultiPolygon' THEN TRY_CAST(geojson -> 'coordinates' AS DOUBLE[][][][]) END AS polygons
    FROM (SELECT * REPLACE (if(json_valid(geojson), geojson, NULL) AS geojson) FROM geo_regions)
), members AS (
    SELECT * EXCLUDE (polygons), generate_subscripts(polygons, 1) AS member, unnest(polygons) AS rings FROM shapes
), rings AS (
    SELECT * EXCLUDE (rings), generate_subscripts(rings, 1) AS ring, unnest(rings) AS points FROM members
), edges AS (
    SELECT * EXCLUDE (a, b), a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2
    FROM (SELECT * EXCLUDE (points), unnest(points[:-2]) AS a, unnest(points[2:]) AS b FROM rings)
), boxes AS (
    SELECT feature_id, member, ring, min(x1) AS west, max(x1) AS east, min(y1) AS south, max(y1) AS north FROM edges
    GROUP BY ALL
), near AS MATERIALIZED (
    SELECT * FROM (SELECT DISTINCT plant_id, lon, lat FROM plants WHERE isfinite(lon) AND isfinite(lat))
    JOIN boxes ON lon BETWEEN west AND east AND lat BETWEEN south AND north
), tested AS (
    SELECT plant_id, feature_id, geo_level, region_code, member, ring,
           count(*) FILTER ((y1 > lat) <> (y2 > lat) AND lon < x1 + (x2 - x1) * (lat - y1) / (y2 - y1)) % 2 = 1
               AS inside,
           bool_or((x2 - x1) * (lat - y1) = (y2 - y1) * (lon - x1)
                   AND (lon - x1) * (lon - x2) <= 0 AND (lat - y1) * (lat - y2) <= 0) AS touches
    FROM near JOIN edges USING (feature_id, member, ring) GROUP BY ALL
), contained AS (
    SELECT plant_id, feature_id, geo_level, region_code FROM tested
    GROUP BY plant_id, feature_id, geo_level, region_code, member
    HAVING bool_or(ring = 1 AND inside) AND NOT bool_or(touches OR ring > 1 AND inside)
)
SELECT plant_id, geo_level, arg_min(region_code, feature_id) AS region_code,
       count(DISTINCT region_code)::INT AS match_count
FROM (SELECT DISTINCT plant_id, unnest(['country', 'zone', 'nuts2', 'nuts3']) AS geo_level FROM plants)
LEFT JOIN contained USING (plant_id, geo_level)
GROUP BY ALL
