WITH deliveries AS (SELECT DISTINCT file_day, mmsi FROM feed_positions), paired AS (
    SELECT d.file_day, d.mmsi, lat, lon, epoch_s - lag(epoch_s) OVER track AS dt_s,
           lag(lat) OVER track AS lat0, lag(lon) OVER track AS lon0, p.file_day < d.file_day AS earlier
    FROM deliveries d JOIN feed_positions p ON p.mmsi IS NOT DISTINCT FROM d.mmsi AND p.file_day <= d.file_day
    WINDOW track AS (PARTITION BY d.file_day, d.mmsi ORDER BY epoch_s, lat, lon)
), legs AS MATERIALIZED (SELECT *, geodesic_km(lat0, lon0, lat, lon) AS km FROM paired)
SELECT file_day, mmsi, CASE WHEN bool_or(earlier) THEN 'update' ELSE 'insert' END AS action, count(*) AS reports,
       sum(CASE WHEN dt_s > 0 AND km / dt_s * 3600 <= 107 THEN km ELSE 0 END) AS total_km
FROM legs
GROUP BY file_day, mmsi
