WITH cells AS {{regional_numbers}},
masses AS (
    SELECT region_code, heading, amount, TRY_CAST(sheet[-9:-6] AS INT) AS data_year,
        CASE regexp_extract(sheet, '^dm_(.*)_\d{4}_kton$', 1)
        WHEN 'BASE' THEN 'medium'
        WHEN if(heading LIKE '1%', 'HIGH', 'TECH') THEN 'high'
        WHEN if(heading LIKE '1%', 'UD06', 'UD01') THEN 'low' END AS scenario
    FROM cells
)
SELECT m.data_year, m.region_code, m.heading::INT AS type_code, m.scenario, m.amount AS mass_kton,
       m.amount * n.amount / 1000 AS quantity,
       n.amount AS ncv, c.amount / n.amount AS cost
FROM masses m JOIN {{biomass_scenarios}} s ON s.name = m.scenario
JOIN {{catalogue_values}} n ON n.sheet = 'biomass_types' AND n.item = m.heading AND n.heading = s.calorific_value
    AND n.amount > 0
LEFT JOIN cells c ON c.sheet = 'rs_cost_2020_euro' AND c.region_code = m.region_code AND c.heading = m.heading
