-- Every usable rule with every regional entity that it applies to, and whether the rule's condition holds.
WITH pairs AS (
    SELECT kind, item AS rule_name, p.* EXCLUDE (regional_entity), string_split(regional_entity, '|') AS names,
           TRY_CAST(positions AS INT[][]) AS groups, target_class, target_param, source_param, if_text, factor, weight,
           const_amount, const_text
    FROM model_config r JOIN {{model_regionalise}} p
      ON p.dataset = r.dataset AND r.source_class = p.source_class || if(kind = 'regional', '__region', '')
    WHERE enabled AND target_class IS NOT NULL AND (kind = 'entity' OR target_param IS NOT NULL)
)
SELECT * EXCLUDE (names, groups),
       array_to_string([array_to_string(list_select(names, g), '__') FOR g IN groups], '|') AS target_entity,
       source_param IS NULL OR EXISTS (
           FROM sector_store s WHERE s.dataset = p.dataset AND entity_class = source_class AND elements = source_entity
             AND param = source_param AND (if_text IS NULL OR text_value = if_text)) AS applies
FROM pairs p
WHERE list_min(flatten(groups)) >= 1 AND list_max(flatten(groups)) <= len(names)
