SELECT mmsi, min(epoch_s) AS start_s, max(epoch_s) AS end_s, count(*) AS fixes,
       arg_min(lat, epoch_s) AS start_lat, arg_min(lon, epoch_s) AS start_lon,
       arg_max(lat, epoch_s) AS end_lat, arg_max(lon, epoch_s) AS end_lon,
       sum(km) FILTER (still) AS jitter_km
FROM (
    SELECT *, coalesce(dt_s <= 3600 AND speed_kmh < 2, false) AS still,
           count(*) FILTER (NOT still) OVER (PARTITION BY mmsi ORDER BY epoch_s) AS run
    FROM fix_steps
)
GROUP BY mmsi, run
HAVING end_s - start_s >= 1800
