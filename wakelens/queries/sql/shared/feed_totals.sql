SELECT mmsi, count(*) AS reports, max(epoch_s) AS last_s, fsum(km ORDER BY seq) AS total_km
FROM feed_legs
GROUP BY mmsi
