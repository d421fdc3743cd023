-- The model's hours, and the hour of a Monday-first profile that each one reads.
WITH hours AS (
    SELECT ts, year(ts) AS weather_year, row_number() OVER (PARTITION BY year(ts) ORDER BY ts) - 1 AS h
    FROM range(TIMESTAMP '1995-01-01', TIMESTAMP '2010-01-01', INTERVAL 1 HOUR) hours(ts)
    WHERE strftime(ts, '%m-%d') <> '02-29'
)
SELECT hours.*, (CASE WHEN h < 8736 THEN h ELSE h - 168 END + 24 * d) % 8736 AS source_hour
FROM hours JOIN (VALUES (1995, 6), (2008, 1), (2009, 3)) weekdays(weather_year, d) USING (weather_year)
