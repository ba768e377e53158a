WITH paired AS (
    SELECT *, row_number() OVER track AS seq, lag(epoch_s) OVER track AS prev_epoch_s,
           lag(lat) OVER track AS prev_lat, lag(lon) OVER track AS prev_lon
    FROM feed_positions
    WINDOW track AS (PARTITION BY mmsi ORDER BY epoch_s, lat, lon)
), measured AS MATERIALIZED (
    SELECT *, epoch_s - prev_epoch_s AS dt_s, geodesic_km(prev_lat, prev_lon, lat, lon) AS raw_km FROM paired
)
SELECT *, raw_km / nullif(dt_s, 0) * 3600 AS speed_kmh,
       CASE WHEN dt_s IS NULL THEN 'first' WHEN dt_s = 0 THEN 'zero_dt'
            WHEN speed_kmh > 107 THEN 'overspeed' ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN raw_km ELSE 0 END AS km
FROM measured
