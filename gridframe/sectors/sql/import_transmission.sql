WITH lines AS (
    SELECT line_id, from_code, to_code, line_type,
           if(isfinite(capacity), capacity, NULL) AS capacity, if(isfinite(potential), potential, NULL) AS potential,
           if(isfinite(unit_capex * length_km), unit_capex * length_km * 1e6, NULL) AS cost,
           if(isfinite(lifetime), lifetime, NULL) AS lifetime
    FROM network_lines WHERE network = 'power' AND from_code IS NOT NULL AND to_code IS NOT NULL
), firsts AS (
    SELECT *, round_even(capacity * 10, 0) / 10 AS e, round_even(potential * 10, 0) / 10 AS p,
           round_even(cost * 10, 0) / 10 AS c
    FROM lines WHERE capacity > 0 OR potential > 0
    QUALIFY row_number() OVER (PARTITION BY from_code, to_code ORDER BY line_id) = 1
)
SELECT from_code, to_code, line_type AS connection_type, e AS links_existing,
       if(p > 0 OR c > 0, e + p, NULL) AS links_limit, if(p > 0 OR c > 0, c, NULL) AS investment_cost,
       if(p > 0 OR c > 0, lifetime, NULL) AS lifetime
FROM firsts
