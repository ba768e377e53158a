SELECT mmsi, start_s, end_s, fixes, start_lat AS lat, start_lon AS lon, jitter_km FROM fix_stops
