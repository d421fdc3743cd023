SELECT * EXCLUDE (dataset, names, dims) FROM {{store_points}}
WHERE dataset = 'industry'
  AND len([i FOR i IN range(1, len(names) + 1) IF dims[i] = 'commodity' AND names[i] IN ('steam', 'heat')]) = 0
