SELECT rule_name, t.dataset, t.source_class, source_entity, region_code, t.target_class, target_entity,
       t.target_param AS param,
       'Base' AS alternative, if(t.kind = 'user', NULL, t.const_amount) AS amount,
       if(t.kind = 'user', c.investment_method, t.const_text) AS text_value
FROM {{rule_targets}} t
LEFT JOIN model_config c ON c.kind = split_part(t.source_class, '__', 1) AND c.item = split_part(source_entity, '|', 1)
WHERE t.kind = 'user' AND c.investment_method IS NOT NULL OR t.kind = 'default' AND applies
