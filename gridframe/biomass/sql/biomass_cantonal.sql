WITH cells AS {{regional_numbers}},
lists AS {{catalogue_values}},
types AS (
    SELECT item AS local_name, (max(amount) FILTER (heading = 'type_code'))::INT AS type_code,
           max(amount) FILTER (heading = 'cost') AS local_cost,
           max(text_value) FILTER (heading = 'energy_code') AS energy_code,
           max(text_value) FILTER (heading = 'bio_name') AS bio_name
    FROM lists WHERE sheet = 'canton_types' GROUP BY ALL
)
SELECT q.region_code, local_name, s.name AS scenario, type_code, q.amount / 1e6 AS quantity, n.amount AS ncv,
       if(energy_code IS NULL, local_cost / 0.8661, coalesce(nullif(r.amount, 0), nullif(c.amount, 0))) AS cost
FROM cells q JOIN types ON local_name = q.heading AND type_code IS NOT NULL
JOIN {{biomass_scenarios}} s ON q.sheet = if(s.name = 'high', 'TheoreticalPotential_GJ', 'SustainablePotential_GJ')
LEFT JOIN lists n ON n.sheet = 'biomass_types' AND n.item = type_code::VARCHAR AND n.heading = s.calorific_value
LEFT JOIN cells r ON r.sheet = 'bio_cost' AND r.data_year = 2020 AND r.key_a = energy_code
    AND r.scenario = s.source_name
                 AND r.item = bio_name AND r.region_code = q.region_code[:-2]
LEFT JOIN cells c ON c.sheet = 'bio_country_cost' AND c.data_year = 2020 AND c.key_a = energy_code
                 AND c.scenario = s.source_name AND c.region_code = q.region_code[:2]
