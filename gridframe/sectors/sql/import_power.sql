SELECT stage, item, region_code, param, 'Base' AS alternative, period, amount FROM (
    SELECT 'power_existing_fleet' AS stage, * FROM {{power_existing_fleet}}
    UNION ALL BY NAME SELECT 'power_existing_costs' AS stage, * FROM {{power_existing_costs}}
    UNION ALL BY NAME SELECT 'power_new_units' AS stage, * FROM {{power_new_units}}
)
