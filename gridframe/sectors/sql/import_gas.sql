SELECT stage, item, region_code, param, 'Base' AS alternative, period, amount FROM (
    SELECT 'gas_technologies' AS stage, * FROM {{gas_technologies}}
    UNION ALL BY NAME SELECT 'gas_storage_costs' AS stage, * FROM {{gas_storage_costs}}
    UNION ALL BY NAME SELECT 'gas_supply' AS stage, * FROM {{gas_supply}}
    UNION ALL BY NAME SELECT 'gas_storage' AS stage, * FROM {{gas_storage}}
    UNION ALL BY NAME SELECT 'gas_networks' AS stage, * FROM {{gas_networks}}
)
