-- The winning cells of the region-free sheets; a heading such as capex_2030 is also given as measure and period.
WITH labelled AS (
    SELECT *, CASE
        WHEN sheet = 'inflation' THEN [data_year::VARCHAR]
        WHEN sheet IN ('gas_conversion', 'industry_inputs') THEN [item, key_a, key_b]
        WHEN sheet = 'gas_storage_costs' THEN [item, data_year::VARCHAR]
        WHEN sheet = 'heat_technologies' THEN [item, key_a, key_b, data_year::VARCHAR]
        WHEN sheet = 'biomass_commodities' THEN [item, key_a]
        ELSE [item] END AS labels
    FROM catalogue_cells
    WHERE CASE WHEN heading IN ('technology', 'param', 'plant_set', 'geo_level', 'main_category', 'energy_code',
        'bio_name')
               THEN text_value IS NOT NULL ELSE isfinite(amount) END
)
SELECT * EXCLUDE (labels),
       CASE WHEN regexp_matches(heading, '_20[345]0$') THEN heading[:-6] END AS measure,
       CASE WHEN regexp_matches(heading, '_20[345]0$') THEN 'y' || heading[-4:] END AS period
FROM labelled
WHERE list_count(labels) = len(labels)
QUALIFY row_number() OVER (PARTITION BY sheet, labels, heading ORDER BY cell_id) = 1
