WITH occupied AS (
    SELECT greatest(0, 719 - floor(lat * 8)::INTEGER) AS y, (floor(lon * 8)::INTEGER + 1440) % 2880 AS x,
           count(DISTINCT (mmsi, floor(epoch_s / 3600))) AS n
    FROM feed_positions
    GROUP BY ALL
), taps AS (
    SELECT unnest([-2, -1, 0, 1, 2]) AS shift, unnest([1, 4, 6, 4, 1]) AS weight
), warm AS (
    SELECT DISTINCT y + down.shift AS y, (x + across.shift + 2880) % 2880 AS x
    FROM occupied, taps down, taps across
    WHERE y + down.shift BETWEEN 0 AND 1439
)
SELECT warm.y, warm.x, coalesce(max(n) FILTER (down.shift = 0 AND across.shift = 0), 0) AS vessel_hours,
       sum(n * down.weight * across.weight) / 256 AS heat
FROM warm, taps down, taps across, occupied
WHERE occupied.y = 1439 - abs(1439 - abs(warm.y + down.shift)) AND occupied.x = (warm.x + across.shift + 2880) % 2880
GROUP BY ALL
