SELECT dataset, 'v_1' AS data_version, row_count FROM (
    SELECT 'electricity_demand' AS dataset, count(*) AS row_count FROM {{import_electricity_demand}} WHERE accepted
    UNION ALL SELECT 'transmission', count(*) FROM {{import_transmission}}
    UNION ALL SELECT 'commodities', count(*) FROM {{import_commodities}}
    UNION ALL SELECT 'cargo', count(*) FROM {{import_cargo}}
    UNION ALL SELECT 'biomass_supply', count(*) FROM {{import_biomass_supply}}
    UNION ALL SELECT 'power', count(*) FROM {{import_power}}
    UNION ALL SELECT 'renewables', count(*) FROM {{import_renewables}}
    UNION ALL SELECT 'hydro', count(*) FROM {{import_hydro}}
    UNION ALL SELECT 'gas', count(*) FROM {{import_gas}}
    UNION ALL SELECT 'heat', count(*) FROM {{import_heat}}
    UNION ALL SELECT 'transport', count(*) FROM {{import_transport}}
    UNION ALL SELECT 'industry', count(*) FROM {{import_industry}}
)
