SELECT mmsi, report_day, count(*) AS reports, sum(km) AS day_km,
       sum(sum(km)) OVER (PARTITION BY mmsi ORDER BY report_day) AS running_km
FROM feed_legs
GROUP BY mmsi, report_day
