-- The plants that have a type, a zone and a capacity.
SELECT p.*, l.region_code
FROM {{typed_plants}} p JOIN {{locate_plants}} l USING (plant_id)
WHERE geo_level = 'zone' AND region_code IS NOT NULL AND mapped_type IS NOT NULL AND isfinite(capacity_mw)
