WITH minutes AS (
    SELECT mmsi, floor(epoch_s / 60)::BIGINT * 60 AS minute_s, lat, lon FROM feed_positions
    QUALIFY row_number() OVER (PARTITION BY mmsi, minute_s ORDER BY epoch_s, lat, lon) = 1
), candidates AS MATERIALIZED (
    SELECT a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, minute_s, a.lat AS lat1, a.lon AS lon1, b.lat AS lat2, b.lon AS lon2
    FROM minutes a JOIN minutes b USING (minute_s)
    WHERE a.mmsi < b.mmsi AND abs(a.lat - b.lat) < 0.005
), measured AS MATERIALIZED (SELECT *, geodesic_km(lat1, lon1, lat2, lon2) AS km FROM candidates)
SELECT mmsi_a, mmsi_b, count(*) AS minutes, min(minute_s) AS first_s, max(minute_s) AS last_s, min(km) AS min_km
FROM measured
WHERE km <= 0.5
GROUP BY ALL
