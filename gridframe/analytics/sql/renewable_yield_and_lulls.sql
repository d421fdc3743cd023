WITH readings AS (SELECT *, year(ts)::INT AS weather_year FROM {{first_readings}} WHERE dataset = 'vre'),
low AS (
    SELECT *, ts - to_hours(row_number() OVER (PARTITION BY series, region_code, weather_year ORDER BY ts)) AS run
    FROM readings WHERE amount < 0.1
), lulls AS (
    SELECT series, region_code, weather_year, run, count(*) AS hours, min(ts) AS lull_start FROM low GROUP BY ALL
), longest AS (
    SELECT * FROM lulls QUALIFY row_number()
        OVER (PARTITION BY series, region_code, weather_year ORDER BY hours DESC, lull_start) = 1
)
SELECT series, region_code, weather_year, count(*) AS hour_count, sum(amount) AS full_load_hours,
       avg(amount) AS mean_availability,
       coalesce(hours, 0) AS longest_lull, lull_start
FROM readings LEFT JOIN longest USING (series, region_code, weather_year)
GROUP BY ALL
