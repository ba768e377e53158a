SELECT file_name, ts_text, mobile_type, mmsi, lat, lon FROM csv_reports
