SELECT rule_name, t.dataset, source_class, source_entity, region_code, target_class, target_entity,
       target_param AS param,
       alternative, period, ts, if(isfinite(amount * coalesce(factor, 1)), amount * coalesce(factor, 1), NULL)
           AS amount, text_value
FROM {{rule_targets}} t
JOIN {{store_points}} s ON s.dataset = t.dataset AND entity_class = source_class AND entity = source_entity
    AND s.param = source_param
WHERE kind = 'fixed' AND (t.dataset <> 'hydro' OR alternative = 'Base')
