-- The cost sheet's cells with their technology's family.
SELECT *, contains(item, 'existing') AS existing,
       coalesce([f FOR f IN ['wind-on', 'wind-off-FB', 'wind-off-FO'] IF contains(item, f)][1], 'solar-PV') AS family
FROM {{catalogue_values}} WHERE sheet = 'vre_costs'
