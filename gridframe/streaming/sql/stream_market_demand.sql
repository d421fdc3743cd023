WITH loads AS (
    SELECT target_code AS market, ts, sum(population * amount) AS mw
    FROM {{first_readings}} JOIN {{crosswalk_links}} ON source_code = region_code
    WHERE dataset = 'demand' AND series = 'load' AND source_level = 'zone' AND target_level = 'market'
        AND isfinite(population)
    GROUP BY ALL
)
SELECT market, ts::DATE AS demand_day, sum(mw) AS energy_mwh, max(mw) AS peak_mw, count(*)::INT AS hour_count FROM loads
GROUP BY ALL
