SELECT dataset, entity_class, param, count(DISTINCT elements) AS entity_count
FROM sector_store s
WHERE dataset IN ('demand', 'power', 'vre', 'hydro', 'gas', 'heat', 'transport', 'industry', 'biomass')
    AND param IS NOT NULL
  AND NOT EXISTS (FROM model_config r
      WHERE r.dataset = s.dataset AND source_class = entity_class AND source_param = param
                    AND enabled AND kind IN ('entity', 'default', 'fixed', 'regional'))
GROUP BY ALL
