WITH facts AS (SELECT row_number() OVER () AS fact_no, * FROM biomass_release),
filters(request_name, field, wanted) AS (VALUES
    ('A', 'nuts0', 'DE'), ('A', 'scenario', 'high'), ('A', 'main_category', 'agriculture'),
    ('B', 'nuts1', 'DE0000'), ('B', 'type_code', '9999'),
    ('C', 'nuts0', 'ZZ'), ('C', 'type_code', '1131'), ('C', 'scenario', 'low'),
    ('D', 'nuts3', 'DE000012'), ('D', 'bidding_zone', 'DE-0000'), ('D', 'scenario', 'High')),
tests AS (
    SELECT facts.*, request_name, coalesce((to_json(facts) ->> field) = wanted, false) AS passes,
           bool_or(passes) OVER (PARTITION BY request_name, field) AS binding
    FROM facts, filters
)
SELECT request_name, type_code, nuts3, nuts2, nuts0, bidding_zone, scenario, main_category,
       if(isnan(quantity), NULL, quantity) AS quantity, if(isnan(cost), NULL, cost) AS cost
FROM tests
QUALIFY bool_and(passes OR NOT binding) OVER (PARTITION BY request_name, fact_no)
    AND row_number() OVER (PARTITION BY request_name, fact_no) = 1
