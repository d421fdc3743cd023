SELECT filter_name, choice, count(*) AS fact_count
FROM (UNPIVOT (SELECT * REPLACE (type_code::VARCHAR AS type_code) FROM biomass_release)
      ON scenario, main_category, type_code, nuts0, nuts1, nuts2, nuts3,
      bidding_zone INTO NAME filter_name VALUE choice)
GROUP BY ALL
