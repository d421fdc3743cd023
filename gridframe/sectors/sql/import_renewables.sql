SELECT stage, item, region_code, param, 'Base' AS alternative, period, ts, amount FROM (
    SELECT 'renewable_costs' AS stage, * FROM {{renewable_costs}}
    UNION ALL BY NAME SELECT 'renewable_sites' AS stage, * FROM {{renewable_sites}}
)
