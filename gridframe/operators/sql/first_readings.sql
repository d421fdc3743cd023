-- The first usable reading of each series, region and time.
SELECT * FROM hourly_series
WHERE ts IS NOT NULL AND isfinite(amount)
QUALIFY row_number() OVER (PARTITION BY dataset, series, region_code, ts ORDER BY reading_id) = 1
