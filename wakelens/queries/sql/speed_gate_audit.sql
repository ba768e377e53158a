SELECT mmsi, count(*) FILTER (status = 'ok') AS ok_legs, count(*) FILTER (status = 'zero_dt') AS zero_dt_legs,
       count(*) FILTER (status = 'overspeed') AS overspeed_legs, coalesce(sum(raw_km), 0) AS raw_km,
       sum(km) AS total_km, max(speed_kmh) AS max_speed_kmh
FROM feed_legs
GROUP BY mmsi
