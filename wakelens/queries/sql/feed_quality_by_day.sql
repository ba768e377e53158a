WITH novel AS (SELECT min(file_day) AS file_day FROM feed_positions GROUP BY mmsi, epoch_s, lat, lon)
SELECT file_day, count(*) AS n_rows, count(*) FILTER (epoch_s IS NULL) AS bad_time,
       count(*) FILTER (NOT lat_ok) AS bad_lat, count(*) FILTER (NOT lon_ok) AS bad_lon,
       count(*) FILTER (mmsi IS NULL) AS no_mmsi, count(epoch_s) FILTER (lat_ok AND lon_ok) AS valid,
       count(*) FILTER (lat_ok AND lon_ok AND epoch_s < epoch(file_day)) AS late,
       count(epoch_s) FILTER (lat_ok AND lon_ok) - (SELECT count(*) FROM novel WHERE file_day = r.file_day) AS repeats
FROM feed_reports r
GROUP BY file_day
