SELECT * EXCLUDE (cost), round_even(cost * 10, 0) / 10 AS operational_cost FROM {{cargo_legs}}
