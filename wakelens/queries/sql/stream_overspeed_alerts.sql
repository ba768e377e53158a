SELECT mmsi, prev_epoch_s AS start_s, epoch_s AS end_s, raw_km, speed_kmh FROM feed_legs WHERE status = 'overspeed'
