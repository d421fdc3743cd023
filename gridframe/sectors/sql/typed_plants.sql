-- Each plant once, with placeholders as null and its model technology.
WITH tidy AS (
    SELECT DISTINCT * REPLACE (
        if(fuel IN ('', ' ', 'unknown', 'Unknown', 'not found', 'Not Found'), NULL, fuel) AS fuel,
        if(technology IN ('', ' ', 'unknown', 'Unknown', 'not found', 'Not Found'), NULL, technology) AS technology)
    FROM plants
)
SELECT tidy.*, arg_min(text_value, cell_id) AS mapped_type
FROM tidy LEFT JOIN catalogue_cells
  ON sheet = 'plant_types' AND text_value IS NOT NULL AND key_a IS NOT DISTINCT FROM fuel
 AND key_b IS NOT DISTINCT FROM technology AND item IS NOT DISTINCT FROM plant_set
GROUP BY ALL
