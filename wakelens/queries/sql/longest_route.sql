WITH paired AS (
    SELECT *, epoch_s - lag(epoch_s) OVER track AS dt_s, lag(lat) OVER track AS lat0, lag(lon) OVER track AS lon0
    FROM csv_positions
    WINDOW track AS (PARTITION BY mmsi ORDER BY epoch_s, lat, lon)
), legs AS MATERIALIZED (SELECT *, geodesic_km(lat0, lon0, lat, lon) AS km FROM paired)
SELECT mmsi, fsum(CASE WHEN dt_s > 0 AND km / dt_s * 3600 <= 107 THEN km ELSE 0 END ORDER BY epoch_s) AS total_km
FROM legs
GROUP BY mmsi
ORDER BY total_km DESC, mmsi NULLS LAST
LIMIT 1
