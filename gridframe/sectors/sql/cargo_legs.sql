-- The unrounded cost of each route for each commodity.
WITH routes AS (
    SELECT from_code, to_code, length_km, CASE WHEN by_road = false THEN 'maritime' ELSE 'road' END AS cargo_mode
    FROM network_lines
    WHERE network = 'cargo' AND from_code IS NOT NULL AND to_code IS NOT NULL AND isfinite(length_km)
    QUALIFY row_number() OVER (PARTITION BY from_code, to_code ORDER BY line_id) = 1
), tariffs AS (
    SELECT item AS commodity, heading AS cargo_mode, avg(amount) AS tariff
    FROM catalogue_cells WHERE sheet = 'tariffs' AND item IS NOT NULL AND isfinite(amount) GROUP BY ALL
)
SELECT from_code, commodity, to_code, cargo_mode, tariff * length_km AS cost FROM routes JOIN tariffs USING (cargo_mode)
