WITH facts AS (
    SELECT if(nuts0 = 'EL', 'GR', nuts0) AS region_code, scenario || '_bio' AS alternative,
           if(isfinite(quantity), quantity, 0) AS q, if(isfinite(cost), cost, 0) AS c
    FROM biomass_release
), grid AS (
    SELECT * FROM (SELECT DISTINCT region_code FROM facts), (SELECT DISTINCT alternative FROM facts)
)
SELECT region_code, alternative, round_even(coalesce(sum(q), 0) * 277777.77 * 10, 0) / 10 AS annual_production,
       round_even(if(sum(q) > 0, 1.32 * sum(q * c) / sum(q) / 0.277778 + 7, 7) * 10, 0) / 10 AS operational_cost
FROM grid LEFT JOIN facts USING (region_code, alternative)
GROUP BY ALL
