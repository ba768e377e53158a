SELECT mmsi, epoch_s, lat, lon, min(epoch_s) OVER (PARTITION BY mmsi) AS first_s
FROM feed_positions
QUALIFY row_number() OVER (PARTITION BY mmsi ORDER BY epoch_s DESC, lat DESC, lon DESC) = 1
