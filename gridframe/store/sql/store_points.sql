-- Each row of the store once, with its element names and their dimensions.
SELECT DISTINCT dataset, entity_class, elements AS entity, param, alternative, plan_period AS period, ts, amount,
       text_value,
       string_split(elements, '|') AS names,
       [regexp_replace(d, '^to_', '') FOR d IN string_split(entity_class, '__')] AS dims
FROM sector_store
