SELECT mmsi, seq, epoch_s, lat, lon, prev_epoch_s, prev_lat, prev_lon, dt_s, raw_km, speed_kmh, status, km
FROM feed_legs
