-- Distance covered by a time, less the distance covered by the earliest report time of the preceding day.
WITH odometer AS (
    SELECT mmsi, epoch_s, sum(sum(km)) OVER (PARTITION BY mmsi ORDER BY epoch_s) AS km
    FROM feed_legs
    GROUP BY mmsi, epoch_s
), spans AS (
    SELECT *, km - first_value(km) OVER (PARTITION BY mmsi ORDER BY epoch_s RANGE 86400 PRECEDING) AS day_km
    FROM odometer
)
SELECT mmsi, max(day_km) AS best_km, max(km) AS total_km FROM spans GROUP BY mmsi
