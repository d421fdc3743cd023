WITH RECURSIVE edges AS (
    SELECT network, unnest([from_code, to_code]) AS a, unnest([to_code, from_code]) AS b,
           network = 'cargo' OR isfinite(capacity) AND capacity > 0 AS connects
    FROM network_lines WHERE from_code IS NOT NULL AND to_code IS NOT NULL
), reach(network, region_code, other) AS (
    SELECT network, a, a FROM edges
    UNION
    SELECT r.network, b, other FROM reach r
    JOIN edges e ON e.network = r.network AND a = region_code AND connects AND other < b
), labelled AS (SELECT network, region_code, min(other) AS island FROM reach GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY network, island) AS island_size FROM labelled
