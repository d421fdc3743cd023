WITH points AS (
    SELECT *, bool_or(param = 'flow_profile') OVER owner AS has_profile,
           bool_or(param = 'flow_annual') OVER owner AS has_annual
    FROM {{store_points}} WHERE dataset = 'draft' AND param IS NOT NULL
    WINDOW owner AS (PARTITION BY entity_class, entity)
)
SELECT entity_class, entity, param, alternative, period, ts, if(isfinite(amount), amount, NULL) * if(
           regexp_full_match(param, '(units|links|storages)_(existing|max_cumulative|fix_cumulative)|max_cumulative'
                                    || '|(storage_)?(investment|fixed)_cost|(other_)?operational_cost|commodity_price')
           OR param = 'flow_annual' AND has_profile OR param = 'flow_profile' AND NOT has_annual, 0.001, 1) AS amount,
       text_value
FROM points
