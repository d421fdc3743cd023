-- The winning number cells of the regional sheets.
WITH labelled AS (
    SELECT *, [region_code] || CASE
        WHEN sheet IN ('heat_scenarios', 'fleet') THEN [item, scenario, data_year::VARCHAR]
        WHEN sheet = 'fuel_weekly' THEN [item, data_year::VARCHAR, week_no::VARCHAR]
        WHEN sheet = 'nonroad_weekly' THEN [data_year::VARCHAR, week_no::VARCHAR]
        WHEN sheet = 'industry_capacity' THEN [item, key_a, unit_name]
        WHEN sheet = 'industry_demand' THEN [key_a, unit_name]
        WHEN sheet IN ('bio_potential', 'bio_cost') THEN [item, key_a, scenario, data_year::VARCHAR]
        WHEN sheet = 'bio_country_cost' THEN [key_a, scenario, data_year::VARCHAR]
        WHEN regexp_matches(sheet, '^(vre|ch4|h2)_|^heat_stock$') THEN [item]
        ELSE [] END AS labels
    FROM regional_cells
    WHERE isfinite(amount)
)
SELECT * EXCLUDE (labels) FROM labelled
WHERE list_count(labels) = len(labels)
QUALIFY row_number() OVER (PARTITION BY sheet, labels, heading ORDER BY cell_id) = 1
