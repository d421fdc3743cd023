-- The first row of each pair of regions; zones on land and at sea count as one list, 'to_model'.
SELECT *, CASE WHEN (source_level, target_level) IN (('zone', 'market'), ('sea_zone', 'sea_basin')) THEN 'to_model'
               ELSE source_level || '_to_' || target_level END AS route
FROM crosswalk
QUALIFY row_number() OVER (PARTITION BY route, source_code, target_code ORDER BY row_id) = 1
