SELECT stage, item, region_code, param, 'Base' AS alternative, NULL::VARCHAR AS period, ts, amount FROM (
    SELECT 'hydro_storage' AS stage, * FROM {{hydro_storage}}
    UNION ALL BY NAME SELECT 'hydro_series' AS stage, * FROM {{hydro_series}}
)
