SELECT floor(lat * 8)::INTEGER AS cell_y, floor(lon * 8)::INTEGER AS cell_x, count(*) AS reports,
       count(DISTINCT [mmsi]) AS vessels, sum(km) AS km
FROM feed_legs
GROUP BY ALL
