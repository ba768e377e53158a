WITH RECURSIVE busy AS (
    SELECT floor(lat * 128)::INTEGER AS cell_y, (floor(lon * 128)::INTEGER + 23040) % 46080 AS cell_x,
           cell_y::BIGINT * 46080 + cell_x AS id, sum(dt_s)::BIGINT AS dwell_s
    FROM feed_legs
    WHERE dt_s BETWEEN 1 AND 3600 AND speed_kmh < 2
    GROUP BY ALL
    HAVING dwell_s >= 1800
), touching AS (
    SELECT a.id, b.id AS other FROM busy a JOIN busy b
    ON b.cell_y BETWEEN a.cell_y - 1 AND a.cell_y + 1 AND abs(a.cell_x - b.cell_x) IN (0, 1, 46079)
), reachable AS (
    SELECT id, other FROM touching
    UNION
    SELECT reachable.id, touching.other FROM reachable JOIN touching ON touching.id = reachable.other
)
SELECT cell_y, cell_x, dwell_s, min(other) AS cluster_id, count(*) AS cluster_cells
FROM busy JOIN reachable USING (id)
GROUP BY ALL
