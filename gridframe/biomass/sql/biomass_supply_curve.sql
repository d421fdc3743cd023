WITH steps AS (
    SELECT if(nuts0 = 'EL', 'GR', nuts0) AS country, scenario, cost, sum(quantity) AS quantity
    FROM biomass_release WHERE isfinite(quantity) AND quantity > 0 AND isfinite(cost) GROUP BY ALL
)
SELECT *, sum(quantity) OVER (PARTITION BY country, scenario ORDER BY cost) AS cumulative_quantity,
       cumulative_quantity / sum(quantity) OVER (PARTITION BY country, scenario) AS cumulative_share
FROM steps
