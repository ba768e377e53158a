SELECT mmsi, epoch_s, lat, lon, mobile_type, file_day FROM feed_positions
