WITH ends AS (
    SELECT mmsi, end_s AS depart_s, end_lat, end_lon, lead(start_s) OVER track AS arrive_s,
           lead(start_lat) OVER track AS next_lat, lead(start_lon) OVER track AS next_lon
    FROM fix_stops
    WINDOW track AS (PARTITION BY mmsi ORDER BY start_s)
), voyages AS MATERIALIZED (SELECT *, geodesic_km(end_lat, end_lon, next_lat, next_lon) AS direct_km FROM ends)
SELECT v.mmsi, depart_s, arrive_s, sum(CASE WHEN speed_kmh > 107 THEN 0 ELSE km END) AS sailed_km,
       count(*) FILTER (speed_kmh > 107) AS overspeed_steps, direct_km
FROM voyages v JOIN fix_steps s ON s.mmsi IS NOT DISTINCT FROM v.mmsi AND epoch_s > depart_s AND epoch_s <= arrive_s
GROUP BY ALL
