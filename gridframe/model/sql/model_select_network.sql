SELECT dataset, a || '_' || commodity || '_' || b AS link, reversed, commodity,
       commodity || '_' || if(reversed, b, a) AS from_node, commodity || '_' || if(reversed, a, b) AS to_node,
       commodity || '_' || CASE WHEN NOT a_inside THEN a WHEN NOT b_inside THEN b END AS outside_node,
       CASE WHEN dataset = 'cargo' THEN NULL WHEN expandable THEN 'cumulative_limits' ELSE 'not_allowed' END
           AS investment_method
FROM {{model_lines}} JOIN (VALUES (false), (true)) directions(reversed) ON dataset = 'cargo' OR NOT reversed
