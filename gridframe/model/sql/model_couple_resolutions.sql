SELECT * EXCLUDE (node) FROM {{possible_couplings}}
WHERE node IN (
    SELECT entity FROM {{store_points}}
    WHERE dataset = 'draft' AND entity_class = 'node' AND param = 'node_type' AND alternative = 'Base'
      AND period IS NULL AND ts IS NULL AND text_value = 'balance'
)
