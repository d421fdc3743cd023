WITH named AS (
    SELECT sheet,
           unnest(['commodity', 'commodity', 'technology', 'commodity__to_technology', 'technology__to_commodity',
                   'commodity__to_technology__to_commodity']) AS entity_class,
           unnest([key_a, key_b, item, key_a || '|' || item, item || '|' || key_b,
               key_a || '|' || item || '|' || key_b]) AS entity
    FROM catalogue_cells
    WHERE key_a || item || key_b IS NOT NULL
      AND (sheet IN ('gas_conversion', 'industry_inputs') OR sheet = 'heat_technologies' AND data_year IS NOT NULL)
    UNION ALL
    SELECT sheet, unnest(['technology', 'region', 'technology__region']),
           unnest([item, region_code, item || '|' || region_code])
    FROM regional_cells
    WHERE item || region_code IS NOT NULL
      AND (sheet IN ('ch4_supply', 'h2_supply', 'heat_stock') OR sheet = 'industry_capacity'
          AND key_a || unit_name IS NOT NULL)
)
SELECT DISTINCT CASE WHEN sheet LIKE 'heat%' THEN 'heat' WHEN sheet LIKE 'industry%' THEN 'industry' ELSE 'gas' END
    AS dataset,
       entity_class, entity
FROM named
