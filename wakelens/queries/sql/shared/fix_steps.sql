WITH fixes AS (
    SELECT mmsi, epoch_s, lat, lon FROM feed_positions
    QUALIFY row_number() OVER (PARTITION BY mmsi, epoch_s ORDER BY lat, lon) = 1
), paired AS (
    SELECT *, lag(epoch_s) OVER track AS prev_epoch_s, lag(lat) OVER track AS prev_lat, lag(lon) OVER track AS prev_lon
    FROM fixes
    WINDOW track AS (PARTITION BY mmsi ORDER BY epoch_s)
), measured AS MATERIALIZED (
    SELECT *, epoch_s - prev_epoch_s AS dt_s, geodesic_km(prev_lat, prev_lon, lat, lon) AS km FROM paired
)
SELECT *, km / dt_s * 3600 AS speed_kmh FROM measured
