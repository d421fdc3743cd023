WITH cells AS (SELECT * FROM {{catalogue_values}}
    WHERE sheet = 'gas_storage_costs' AND data_year IN (2030, 2040, 2050)),
lifetimes AS (SELECT item, amount AS lifetime FROM cells WHERE heading = 'lifetime' AND data_year = 2030),
years AS (
    SELECT sheet, item, data_year, max(amount) FILTER (heading = 'capex') AS capex,
           max(amount) FILTER (heading = 'fom') AS fom, max(amount) FILTER (heading = 'vom') AS vom
    FROM cells GROUP BY ALL
), costs AS (
    SELECT item, unnest(['investment_cost', 'fixed_cost', 'operational_cost_in', 'operational_cost_out']) AS param,
           'y' || data_year AS period, unnest([1e6 * capex + fom * lifetime, fom, vom / 2, vom / 2]) * factor AS amount
    FROM years JOIN {{price_factors}} USING (sheet, item) LEFT JOIN lifetimes USING (item)
)
SELECT * FROM costs WHERE amount IS NOT NULL QUALIFY min(period) OVER (PARTITION BY item, param) = 'y2030'
UNION ALL
SELECT item, 'lifetime', NULL, lifetime FROM lifetimes
UNION ALL
SELECT item, replace(heading, 'eff', 'efficiency'), NULL, avg(amount)
FROM cells WHERE heading IN ('eff_in', 'eff_out') GROUP BY ALL HAVING count(*) = 3
