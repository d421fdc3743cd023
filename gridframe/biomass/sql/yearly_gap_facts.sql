WITH cells AS (SELECT *, region_code[:2] AS country FROM {{regional_numbers}}
    WHERE sheet LIKE 'bio%'),
lists AS {{catalogue_values}},
potentials AS (
    SELECT p.*, s.*, rpad(k.amount::INT::VARCHAR, 4, '0')::INT AS type_code
    FROM cells p JOIN {{biomass_scenarios}} s ON s.source_name = p.scenario
    JOIN lists k ON k.sheet = 'biomass_commodities' AND k.heading = 'code' AND k.item = p.item AND k.key_a = p.key_a
    WHERE p.sheet = 'bio_potential'
)
SELECT region_code || CASE WHEN region_code IN ('ME', 'RS', 'UA', 'AL', 'BA') THEN '11'
                           WHEN region_code IN ('MK', 'XK') THEN '00' ELSE '' END AS region_code,
       data_year, item, key_a, name AS scenario, type_code, amount AS quantity,
       (SELECT n.amount FROM lists n WHERE n.sheet = 'biomass_types' AND n.heading = p.calorific_value
        ORDER BY abs(TRY_CAST(n.item AS INT) - p.type_code), n.cell_id LIMIT 1) AS ncv,
       coalesce(
           (SELECT nullif(c.amount, 0) FROM cells c
            WHERE c.sheet = 'bio_cost' AND c.country = p.country AND c.item = p.item AND c.key_a = p.key_a
                AND c.scenario = p.scenario AND c.data_year = p.data_year
            ORDER BY c.region_code <> p.region_code, c.cell_id LIMIT 1),
           (SELECT nullif(c.amount, 0) FROM cells c
            WHERE c.sheet = 'bio_country_cost' AND c.region_code = p.country AND c.key_a = p.key_a
                AND c.scenario = p.scenario AND c.data_year = p.data_year)) AS cost
FROM potentials p
WHERE country = 'NO' OR country <> 'CH' AND type_code // 100 = 61
