SELECT * FROM csv_reports WHERE epoch_s IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
