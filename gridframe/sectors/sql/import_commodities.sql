WITH cells AS (SELECT * FROM {{catalogue_values}} WHERE sheet = 'commodities')
SELECT item, 'commodity_price' AS param, period, round_even(amount * factor * 10, 0) / 10 AS amount
FROM cells JOIN {{price_factors}} USING (sheet, item)
WHERE measure = 'price' AND item IN (SELECT item FROM cells WHERE heading = 'price_2030')
UNION ALL
SELECT item, 'co2_content', NULL, amount FROM cells WHERE heading = 'co2'
