SELECT stage, item, region_code, param, coalesce(alternative, 'Base') AS alternative, period, ts, amount FROM (
    SELECT 'ev_charging_profiles' AS stage, * FROM {{ev_charging_profiles}}
    UNION ALL BY NAME SELECT 'ev_fleet_flexibility' AS stage, * FROM {{ev_fleet_flexibility}}
    UNION ALL BY NAME SELECT 'road_fuel_demand' AS stage, * FROM {{road_fuel_demand}}
    UNION ALL BY NAME SELECT 'nonroad_demand' AS stage, * FROM {{nonroad_demand}}
)
