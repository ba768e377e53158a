WITH between_fixes AS (
    SELECT *, unnest(range(floor(prev_epoch_s / 600)::BIGINT * 600 + 600, epoch_s, 600)) AS tick_s,
           CASE WHEN lon::DOUBLE - prev_lon > 180 THEN -360 WHEN lon::DOUBLE - prev_lon <= -180 THEN 360 ELSE 0 END
               + lon::DOUBLE - prev_lon AS east
    FROM fix_steps
    WHERE dt_s <= 3600 AND speed_kmh <= 107
), interpolated AS (
    SELECT mmsi, tick_s, prev_lat + (tick_s - prev_epoch_s) / dt_s * (lat::DOUBLE - prev_lat) AS lat,
           prev_lon + (tick_s - prev_epoch_s) / dt_s * east AS lon
    FROM between_fixes
)
SELECT mmsi, epoch_s, lat::DOUBLE AS lat, lon::DOUBLE AS lon, true AS observed FROM fix_steps WHERE epoch_s % 600 = 0
UNION ALL
SELECT mmsi, tick_s, lat, lon - 360 * floor((lon + 180) / 360), false FROM interpolated
