WITH rules AS (
    SELECT item AS rule_name, dataset, source_class AS entity_class, source_param AS param FROM model_config
    WHERE kind = 'regional' AND enabled AND weight IN ('population', 'area')
), regridded AS {{model_regional_values}},
terms AS (
    SELECT rule_name, names[-1] AS region_code, alternative, period, amount, 'stored' AS step
    FROM {{store_points}} JOIN rules USING (dataset, entity_class, param) WHERE isfinite(amount)
    UNION ALL
    SELECT rule_name, region_code, alternative, period, amount, 'regridded' FROM regridded
    UNION ALL
    SELECT rule_name, region_code, alternative, period, amount, 'in_model'
    FROM regridded ANTI JOIN {{gated_entities}} USING (dataset, source_class, source_entity, region_code)
)
SELECT rule_name, dataset, param, region_code[:2] AS country, alternative, period,
       sum(if(step = 'stored', amount, 0)) AS stored, sum(if(step = 'regridded', amount, 0)) AS regridded,
       sum(if(step = 'in_model', amount, 0)) AS in_model
FROM terms JOIN rules USING (rule_name) GROUP BY ALL
