WITH measured AS MATERIALIZED (SELECT *, geodesic_km(lat1, lon1, lat2, lon2) AS length_km FROM supplied_legs)
SELECT leg_id,
       CASE WHEN lat1 IS NULL OR lon1 IS NULL OR lat2 IS NULL OR lon2 IS NULL THEN 'missing'
            WHEN start_s IS NULL OR end_s IS NULL THEN 'no_time'
            WHEN start_s > end_s THEN 'reversed'
            WHEN length_km IS NULL THEN 'bad_point'
            WHEN start_s = end_s THEN 'zero_dt'
            WHEN length_km / (end_s::HUGEINT - start_s) * 3600 > 107 THEN 'overspeed'
            ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN length_km WHEN status IN ('missing', 'zero_dt', 'overspeed') THEN 0 END AS km
FROM measured
