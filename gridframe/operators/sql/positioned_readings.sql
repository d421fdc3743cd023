-- Heat and heat-pump readings labelled by their position in the file.
WITH lines AS (
    SELECT * FROM hourly_series WHERE dataset IN ('heat', 'cop')
    QUALIFY row_number() OVER (PARTITION BY dataset, series, region_code, file_year, line_no ORDER BY reading_id) = 1
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY dataset, series, region_code, file_year ORDER BY line_no) - 1 AS h
    FROM lines
)
SELECT dataset, series, region_code, c.ts, amount
FROM numbered n JOIN {{model_hours}} c ON c.weather_year = n.file_year AND c.h = n.h
WHERE isfinite(amount)
