WITH suspects AS MATERIALIZED (
    SELECT *, lead(km) OVER track AS out_km, lead(epoch_s) OVER track AS next_epoch_s,
           lead(lat) OVER track AS next_lat, lead(lon) OVER track AS next_lon
    FROM fix_steps
    WINDOW track AS (PARTITION BY mmsi ORDER BY epoch_s)
    QUALIFY speed_kmh > 107 AND lead(speed_kmh) OVER track > 107
)
SELECT mmsi, epoch_s, lat, lon, km AS in_km, out_km
FROM suspects
WHERE geodesic_km(prev_lat, prev_lon, next_lat, next_lon) / (next_epoch_s - prev_epoch_s) * 3600 <= 107
