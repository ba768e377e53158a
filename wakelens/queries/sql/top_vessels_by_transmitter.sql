WITH kinds AS (
    SELECT mmsi, mobile_type FROM feed_positions WHERE mobile_type IS NOT NULL GROUP BY mmsi, mobile_type
    QUALIFY row_number() OVER (PARTITION BY mmsi ORDER BY count(*) DESC, mobile_type) = 1
)
SELECT mobile_type,
       row_number() OVER (PARTITION BY mobile_type ORDER BY total_km DESC, t.mmsi NULLS LAST)::INTEGER AS place,
       t.mmsi, total_km
FROM feed_totals t LEFT JOIN kinds k ON t.mmsi IS NOT DISTINCT FROM k.mmsi
QUALIFY place <= 10
