WITH seen AS (
    SELECT DISTINCT item, data_year FROM catalogue_cells
    WHERE sheet = 'cost_catalogue' AND item IS NOT NULL AND data_year IS NOT NULL
), absent AS (SELECT a.item, b.data_year FROM seen a, seen b EXCEPT SELECT * FROM seen)
SELECT *, (SELECT string_agg(data_year, ',' ORDER BY data_year) FROM seen WHERE seen.item = absent.item)
    AS present_years
FROM absent
