SELECT mmsi, prev_epoch_s AS start_s, epoch_s AS end_s, dt_s AS gap_s, raw_km, status = 'ok' AS counted
FROM feed_legs
WHERE dt_s > 3600
