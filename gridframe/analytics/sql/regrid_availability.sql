WITH terms AS (
    SELECT series, target_code, ts, amount * if(contains(series, 'existing'), capacity, potential) AS term
    FROM {{first_readings}} JOIN {{crosswalk_links}} ON route = 'to_model' AND source_code = region_code
    WHERE dataset = 'vre'
)
SELECT series, target_code, ts, sum(term) AS amount, count(*)::INT AS source_count FROM terms WHERE isfinite(term)
GROUP BY ALL
