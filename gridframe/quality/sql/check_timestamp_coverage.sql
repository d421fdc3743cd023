WITH readings AS (SELECT dataset, series, region_code, ts - to_minutes(coalesce(utc_offset_min, 0)) AS utc
    FROM hourly_series),
judged AS (SELECT dataset, series, region_code, count(*) - count(utc) AS bad_timestamps FROM readings GROUP BY ALL),
expected AS (SELECT day + to_hours(h) AS utc FROM {{weather_days}}, range(24) hours(h)),
absent AS (
    SELECT dataset, series, region_code, count(*) AS absent_hours, array_to_string(min(utc, 5), ',') AS first_absent
    FROM (FROM judged, expected) ANTI JOIN readings USING (dataset, series, region_code, utc) GROUP BY ALL
)
SELECT judged.*, coalesce(absent_hours, 0) AS absent_hours, first_absent
FROM judged LEFT JOIN absent USING (dataset, series, region_code)
WHERE bad_timestamps > 0 OR absent.absent_hours > 0
