WITH points AS (SELECT * FROM {{store_points}} WHERE dataset IN ('power', 'power_edits') AND param IS NOT NULL)
SELECT * EXCLUDE (dataset, names, dims),
       CASE WHEN dataset = 'power' THEN 'kept' WHEN min(dataset) OVER value = 'power' THEN 'updated' ELSE 'inserted' END
           AS outcome
FROM points
WINDOW value AS (PARTITION BY entity_class, entity, param, alternative)
QUALIFY dataset = max(dataset) OVER value
