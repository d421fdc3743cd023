SELECT dataset, series, region_code, ts - to_minutes(coalesce(utc_offset_min, 0)) AS ts, min(reading_id) AS reading_id,
       arg_min(amount, reading_id) AS amount, count(*) AS deliveries, max(received_at) AS last_received
FROM hourly_series WHERE ts IS NOT NULL AND isfinite(amount)
GROUP BY ALL
