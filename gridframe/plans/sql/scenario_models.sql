-- Over a table "model" with the rows of a built model.
WITH listed AS (
    SELECT scenario, unnest(alternatives) AS alternative, generate_subscripts(alternatives, 1) AS priority
    FROM (VALUES
        ('central', ['Base', 'central', 'central_flex10', 'medium_bio']),
        ('local', ['Base', 'local', 'local_flex10', 'low_bio', 'dear_gas', 'long_life'])
    ) AS scenarios(scenario, alternatives)
)
SELECT scenario, model.* FROM model JOIN listed USING (alternative) WHERE param IS NOT NULL
QUALIFY priority = max(priority) OVER (PARTITION BY scenario, entity_class, entity, param)
UNION ALL
SELECT scenario, model.* FROM model, (SELECT DISTINCT scenario FROM listed) WHERE param IS NULL
