SELECT *, DATE '1970-01-01' + floor(epoch_s / 86400)::INTEGER AS report_day
FROM feed_reports
WHERE epoch_s IS NOT NULL AND lat_ok AND lon_ok
