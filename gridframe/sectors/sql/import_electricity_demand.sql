SELECT 'elec' AS item, region_code, 'flow_profile' AS param, r.ts + shift AS ts,
       round_even(-amount * 10, 0) / 10 AS amount,
       count(*) OVER (PARTITION BY region_code, year(r.ts)) = 8760 AS accepted
FROM {{first_readings}} r JOIN {{weather_days}} d ON r.ts::DATE = d.day
WHERE dataset = 'demand' AND series = 'load' AND r.ts = date_trunc('hour', r.ts)
