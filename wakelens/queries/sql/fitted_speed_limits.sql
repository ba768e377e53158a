WITH types AS (
    SELECT mmsi, ship_type FROM feed_positions WHERE ship_type IS NOT NULL GROUP BY mmsi, ship_type
    QUALIFY row_number() OVER (PARTITION BY mmsi ORDER BY count(*) DESC, ship_type) = 1
), typed AS (
    SELECT l.mmsi, t.ship_type, speed_kmh, km FROM feed_legs l LEFT JOIN types t ON l.mmsi IS NOT DISTINCT FROM t.mmsi
), limits AS (
    SELECT ship_type, least(1.25 * list_sort(list(speed_kmh))[(99 * count(speed_kmh) + 99) // 100], 107) AS limit_kmh
    FROM (SELECT ship_type, CASE WHEN speed_kmh <= 107 THEN speed_kmh END AS speed_kmh FROM typed)
    GROUP BY ship_type
)
SELECT mmsi, typed.ship_type, limit_kmh, sum(CASE WHEN speed_kmh <= limit_kmh THEN km ELSE 0 END) AS fitted_km
FROM typed JOIN limits ON typed.ship_type IS NOT DISTINCT FROM limits.ship_type
GROUP BY ALL
