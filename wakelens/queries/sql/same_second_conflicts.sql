WITH points AS MATERIALIZED (
    SELECT mmsi, epoch_s, lat, lon, count(*) AS copies,
           first_value(lat) OVER lowest AS lat0, first_value(lon) OVER lowest AS lon0
    FROM feed_positions
    GROUP BY mmsi, epoch_s, lat, lon
    WINDOW lowest AS (PARTITION BY mmsi, epoch_s ORDER BY lat, lon)
    QUALIFY count(*) OVER (PARTITION BY mmsi, epoch_s) > 1
)
SELECT mmsi, epoch_s, sum(copies)::BIGINT AS reports, count(*) AS positions,
       max(geodesic_km(lat0, lon0, lat, lon)) AS spread_km
FROM points
GROUP BY mmsi, epoch_s
