-- What the sources call each scenario.
SELECT * FROM (VALUES ('high', 'maximum', 'High'), ('medium', 'typical', 'Med'), ('low', 'minimum', 'Low'))
    scenarios(name, calorific_value, source_name)
