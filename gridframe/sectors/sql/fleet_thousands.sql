-- Thousands of vehicles per fuel.
WITH cells AS (SELECT * FROM {{regional_numbers}} WHERE sheet = 'fleet')
SELECT region_code, item AS vehicle, scenario, data_year AS plan_year, s.heading AS fuel,
       t.amount * s.amount / 1000 AS n
FROM cells t JOIN cells s USING (region_code, item, scenario, data_year) WHERE t.heading = 'total'
