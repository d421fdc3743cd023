WITH stored AS (
    SELECT *, string_split(elements, '|') AS names,
        string_split(replace(entity_class, '__to_', '__'), '__') AS dimensions
    FROM sector_store WHERE dataset = 'industry'
), fine_products AS (
    SELECT item FROM catalogue_cells
    WHERE sheet = 'industry_products' AND heading = 'geo_level' AND text_value IS NOT NULL
    GROUP BY item HAVING arg_min(text_value, cell_id) = 'nuts3'
), fine_routes AS (
    SELECT names[1] FROM stored
    WHERE entity_class = 'technology__to_commodity' AND names[2] != 'CO2'
        AND names[1] IN (SELECT elements FROM stored WHERE entity_class = 'technology')
    GROUP BY 1 HAVING min(names[2]) IN (FROM fine_products)
)
SELECT unnest(CASE
        WHEN list_contains(dimensions, 'technology') THEN
            [if(names[list_position(dimensions, 'technology')] IN (FROM fine_routes),
                'industry_fine', 'industry_coarse')]
        WHEN entity_class = 'commodity__region' THEN
            [if(names[1] IN (FROM fine_products), 'industry_fine', 'industry_coarse')]
        ELSE ['industry_fine', 'industry_coarse']
    END) AS part,
    dataset, entity_class, elements AS entity, param, alternative, plan_period AS period, ts, amount, text_value
FROM stored
