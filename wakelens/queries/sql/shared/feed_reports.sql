SELECT *, report_epoch(ts_text) AS epoch_s,
       coalesce(lat BETWEEN -90 AND 90, false) AS lat_ok, coalesce(lon BETWEEN -180 AND 180, false) AS lon_ok
FROM ais_reports
