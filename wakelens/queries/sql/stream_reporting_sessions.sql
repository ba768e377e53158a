WITH gaps AS (
    SELECT mmsi, epoch_s, epoch_s - lag(epoch_s) OVER (PARTITION BY mmsi ORDER BY epoch_s) AS gap_s FROM feed_positions
)
SELECT mmsi, min(epoch_s) AS start_s, max(epoch_s) AS end_s, count(*) AS reports
FROM (SELECT *, count(*) FILTER (gap_s > 1800) OVER (PARTITION BY mmsi ORDER BY epoch_s) AS spell FROM gaps)
GROUP BY mmsi, spell
