SELECT rule_name, dataset, source_class, source_entity, region_code, target_class, target_entity
FROM {{rule_targets}} WHERE kind = 'entity' AND applies
