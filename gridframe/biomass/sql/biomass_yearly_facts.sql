WITH sources AS (
    SELECT 'biomass_regional' AS stage, * FROM {{yearly_regional_facts}}
    UNION ALL BY NAME SELECT 'biomass_cantonal' AS stage, 2018 AS data_year, * FROM {{biomass_cantonal}}
    UNION ALL BY NAME SELECT 'biomass_gap_fill' AS stage, * FROM {{yearly_gap_facts}}
), facts AS (
    SELECT *, stage = 'biomass_gap_fill' AS coarse,
           CASE WHEN NOT coarse THEN region_code[:-2] WHEN len(region_code) = 2 THEN '-' ELSE region_code END AS nuts2
    FROM sources
), zones AS (
    SELECT unnest([false, true]) AS coarse, unnest([region_code, region_code[:-2]]) AS region_code, bidding_zone,
           feature_id
    FROM geo_regions WHERE geo_level = 'nuts3'
), kinds AS (
    SELECT * FROM catalogue_cells WHERE sheet = 'biomass_types' AND heading = 'main_category' AND text_value IS NOT NULL
)
SELECT stage, data_year, type_code, if(coarse, '-', region_code) AS nuts3, nuts2,
       if(nuts2 = '-', '-', nuts2[:-2]) AS nuts1,
       region_code[:2] AS nuts0, quantity, (type_code // 100)::INT AS category, (type_code // 10)::INT AS subcategory,
       scenario, ncv,
       if(nuts2 = '-', region_code[:2],
           (SELECT bidding_zone FROM zones z WHERE z.coarse = f.coarse AND z.region_code = f.region_code
                                         ORDER BY feature_id LIMIT 1)) AS bidding_zone,
       (SELECT text_value FROM kinds k WHERE k.item[:2] = (f.type_code // 100)::VARCHAR
        ORDER BY k.item <> f.type_code::VARCHAR, cell_id LIMIT 1) AS main_category,
       cost
FROM facts f
