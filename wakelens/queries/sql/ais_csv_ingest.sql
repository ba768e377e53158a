SELECT file_name,
       CASE WHEN epoch_s IS NULL THEN 'bad_time'
            WHEN (lat BETWEEN -90 AND 90) IS NOT TRUE THEN 'bad_lat'
            WHEN (lon BETWEEN -180 AND 180) IS NOT TRUE THEN 'bad_lon'
            ELSE 'stored' END AS outcome,
       count(*) AS n_lines, count(DISTINCT mmsi) AS vessels
FROM csv_reports
GROUP BY ALL
