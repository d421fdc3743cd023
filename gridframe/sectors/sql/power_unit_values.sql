-- Parameters with fixed costs as money, and capture only where there is any.
WITH given AS {{power_parameters}}
SELECT * FROM given
WHERE param NOT LIKE 'fixed_cost%' AND (param <> 'CO2_captured' OR contains(technology, '+CC'))
UNION ALL
SELECT f.* REPLACE (i.amount * f.amount / 100 AS amount)
FROM given f JOIN given i ON i.technology = f.technology AND i.data_year = f.data_year
    AND i.param = 'investment' || f.param[6:]
WHERE f.param IN ('fixed_cost', 'fixed_cost_energy', 'fixed_cost_power')
