SELECT DATE '1970-01-01' + floor(epoch_s / 86400)::INTEGER AS report_day, count(*) AS reports,
       count(DISTINCT mmsi) AS vessels, count(DISTINCT file_name) AS files,
       min(epoch_s) AS first_s, max(epoch_s) AS last_s
FROM csv_positions
GROUP BY ALL
