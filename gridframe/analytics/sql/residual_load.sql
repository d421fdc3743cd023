WITH terms AS (
    SELECT * FROM {{first_readings}} JOIN {{crosswalk_links}} ON source_code = region_code
    WHERE dataset IN ('demand', 'vre') AND source_level = 'zone' AND target_level = 'market'
), demand AS (
    SELECT target_code AS market, ts, sum(population * amount) AS demand_mw
    FROM terms WHERE series = 'load' AND isfinite(population) GROUP BY ALL
), supply AS (
    SELECT target_code AS market, ts, sum(area * t.amount * c.amount * 1000) AS mw
    FROM terms t JOIN {{regional_numbers}} c USING (region_code)
    WHERE sheet = 'vre_existing' AND heading = 'gw_2030' AND isfinite(area)
      AND (item, series) IN (('wind-on-existing', 'wind-on-existing'), ('solar-PV-existing', 'solar-PV-no-tracking'))
    GROUP BY ALL
), residuals AS (
    SELECT market, ts, demand_mw, coalesce(mw, 0) AS renewable_mw,
           if(abs(demand_mw - renewable_mw) < 1e-7, 0, demand_mw - renewable_mw) AS residual_mw
    FROM demand LEFT JOIN supply USING (market, ts)
)
SELECT r.*, if(abs(r.residual_mw - p.residual_mw) < 1e-7, 0, r.residual_mw - p.residual_mw) AS ramp_mw
FROM residuals r LEFT JOIN residuals p ON p.market = r.market AND p.ts = r.ts - INTERVAL 1 HOUR
