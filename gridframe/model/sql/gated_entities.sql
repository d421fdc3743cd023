-- Each sector entity with the regions in which a gate rejects one of its elements.
WITH verdicts AS (
    SELECT * FROM {{model_gate_capacity}}
    UNION ALL BY NAME SELECT 'vre' AS dataset, * FROM {{model_gate_renewables}}
    UNION ALL BY NAME SELECT 'hydro' AS dataset, * FROM {{model_gate_hydro}}
    UNION ALL BY NAME SELECT 'industry' AS dataset, * FROM {{model_gate_industry}}
    UNION ALL BY NAME SELECT 'transport' AS dataset, * FROM {{model_gate_vehicles}}
), members AS (
    SELECT DISTINCT dataset, entity_class AS source_class, entity AS source_entity, unnest(dims) AS dimension,
           unnest(names) AS item
    FROM {{store_points}} WHERE NOT list_contains(dims, 'region')
)
SELECT DISTINCT dataset, source_class, source_entity, region_code
FROM verdicts JOIN members USING (dataset, dimension, item) WHERE NOT kept
