-- The heating technologies' cells, with the CO2 in the fuel of those that capture it.
SELECT * EXCLUDE (period), if(contains(item, '+CC'),
       CASE key_a WHEN 'CH4' THEN 0.2 WHEN 'HC' THEN 0.25 WHEN 'coal' THEN 0.37 WHEN 'waste' THEN 0.13
           WHEN 'bio' THEN 0.35 END,
       NULL)::DOUBLE AS co2
FROM {{catalogue_values}} WHERE sheet = 'heat_technologies' AND key_b <> 'DH'
