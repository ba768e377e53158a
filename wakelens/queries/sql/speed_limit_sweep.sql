WITH vessels AS (
    SELECT limit_kmh, mmsi, count(*) FILTER (speed_kmh > limit_kmh) AS too_fast,
           fsum(CASE WHEN speed_kmh <= limit_kmh THEN raw_km ELSE 0 END ORDER BY seq) AS km
    FROM (SELECT *, unnest([30, 50, 80, 107, 150, 300]) AS limit_kmh FROM feed_legs)
    GROUP BY limit_kmh, mmsi
)
SELECT limit_kmh, sum(too_fast)::BIGINT AS overspeed_legs, sum(km) AS fleet_km,
       first(mmsi ORDER BY km DESC, mmsi NULLS LAST) AS winner_mmsi, max(km) AS winner_km
FROM vessels
GROUP BY limit_kmh
