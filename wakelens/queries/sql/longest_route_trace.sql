SELECT row_number() OVER route AS seq, mmsi, epoch_s, lat, lon, sum(sum(km)) OVER route AS running_km
FROM feed_legs
WHERE mmsi IS NOT DISTINCT FROM (SELECT mmsi FROM feed_totals ORDER BY total_km DESC, mmsi NULLS LAST LIMIT 1)
GROUP BY mmsi, epoch_s, lat, lon
WINDOW route AS (ORDER BY epoch_s, lat, lon)
