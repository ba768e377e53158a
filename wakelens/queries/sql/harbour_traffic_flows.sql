WITH RECURSIVE stops AS (
    SELECT *, floor(start_lat * 128)::BIGINT AS y, (floor(start_lon * 128)::BIGINT + 23040) % 46080 AS x,
           y * 46080 + x AS id
    FROM fix_stops
), cells AS (
    SELECT DISTINCT y, x, id FROM stops
), touching AS (
    SELECT a.id, b.id AS other FROM cells a JOIN cells b
    ON b.y BETWEEN a.y - 1 AND a.y + 1 AND abs(a.x - b.x) IN (0, 1, 46079)
), reachable AS (
    SELECT id, other FROM touching
    UNION
    SELECT reachable.id, touching.other FROM reachable JOIN touching ON touching.id = reachable.other
), voyages AS (
    SELECT mmsi, harbour AS from_harbour, lead(harbour) OVER track AS to_harbour,
           lead(start_s) OVER track - end_s AS duration_s
    FROM stops JOIN (SELECT id, min(other) AS harbour FROM reachable GROUP BY id) USING (id)
    WINDOW track AS (PARTITION BY mmsi ORDER BY start_s)
)
SELECT from_harbour, to_harbour, count(*) AS voyages, count(DISTINCT [mmsi]) AS vessels,
       list_sort(list(duration_s))[(count(*) + 1) // 2] AS median_s
FROM voyages
WHERE to_harbour IS NOT NULL
GROUP BY from_harbour, to_harbour
