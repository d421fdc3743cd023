WITH links AS (
    SELECT *, count(*) OVER (PARTITION BY target_code) AS zones FROM {{crosswalk_links}}
    WHERE source_level = 'zone' AND target_level = 'market' AND target_code IN {{model_markets}}
)
SELECT target_code AS market, r.ts + shift AS ts,
       0.001 * sum(population * round_even(-amount * 10, 0) / 10) AS demand_gw,
       count(*)::INT AS zones_reporting, zones::INT AS zones_expected
FROM {{first_readings}} r JOIN {{weather_days}} ON r.ts::DATE = day JOIN links ON source_code = region_code
WHERE dataset = 'demand' AND series = 'load' AND isfinite(population)
GROUP BY ALL
