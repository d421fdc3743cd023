-- Inflation since the price year of each item of the priced sheets.
WITH cells AS {{catalogue_values}},
priced AS (
    SELECT sheet, item, max(amount) FILTER (heading = 'price_year'
        AND (sheet <> 'gas_storage_costs' OR data_year = 2030)) AS since
    FROM cells WHERE sheet IN ('commodities', 'gas_costs', 'gas_storage_costs') GROUP BY ALL
)
SELECT p.sheet, p.item, coalesce(product(1 + r.amount / 100 ORDER BY r.data_year), 1) AS factor
FROM priced p LEFT JOIN cells r ON r.sheet = 'inflation' AND r.heading = 'rate_pct' AND r.data_year > p.since
GROUP BY ALL
