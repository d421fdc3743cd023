WITH cells AS {{catalogue_values}},
listed AS (
    SELECT t.text_value AS technology, p.text_value AS param, c.data_year,
           if(isfinite(c.amount) AND c.amount <> 0, c.amount, NULL) AS amount
    FROM catalogue_cells c
    JOIN cells t ON t.sheet = 'catalogue_names' AND t.heading = 'technology' AND t.item = c.item
    JOIN cells p ON p.sheet = 'catalogue_names' AND p.heading = 'param' AND p.item = c.heading
    WHERE c.sheet = 'cost_catalogue' AND c.data_year IN (2020, 2030, 2040, 2050)
    QUALIFY row_number() OVER (PARTITION BY t.text_value, p.text_value, c.data_year ORDER BY c.cell_id DESC) = 1
), catalogue AS (
    SELECT technology, param, data_year, amount * if(param = 'investment_cost', 1000, 1) AS amount,
           'catalogue' AS origin, 1 AS rank
    FROM listed WHERE amount IS NOT NULL
    QUALIFY data_year = 2020 OR count(*) FILTER (data_year > 2020) OVER (PARTITION BY technology, param) = 3
), assumed AS (
    SELECT item AS technology, regexp_extract(heading, '\S+') AS param, amount
    FROM catalogue_cells WHERE sheet = 'assumptions' AND item IS NOT NULL AND isfinite(amount)
    QUALIFY row_number() OVER (PARTITION BY technology, param ORDER BY cell_id DESC) = 1
), offers AS (
    SELECT * FROM catalogue
    UNION ALL
    SELECT technology, param, unnest([2020, 2030, 2040, 2050]), amount, 'assumption',
           if(param IN ('conversion_rate', 'CO2_captured') OR starts_with(param, 'investment_cost'), 0, 2)
    FROM assumed
), inflation AS (
    SELECT coalesce(product(1 + amount / 100), 1) AS factor
    FROM cells WHERE sheet = 'inflation' AND heading = 'rate_pct' AND data_year > 2020
)
SELECT technology, param, data_year,
       amount * if(regexp_matches(param, '^(investment|operational)_cost'), (SELECT factor FROM inflation), 1)
           AS amount, origin
FROM offers
QUALIFY row_number() OVER (PARTITION BY technology, param, data_year ORDER BY rank) = 1
