SELECT stage, item, region_code, param, coalesce(alternative, 'Base') AS alternative, period, ts, amount FROM (
    SELECT 'heat_new_technologies' AS stage, * FROM {{heat_new_technologies}}
    UNION ALL BY NAME SELECT 'heat_existing_stock' AS stage, * FROM {{heat_existing_stock}}
    UNION ALL BY NAME SELECT 'heat_demand_profiles' AS stage, * FROM {{heat_demand_profiles}}
    UNION ALL BY NAME SELECT 'heat_pump_cop' AS stage, * FROM {{heat_pump_cop}}
)
