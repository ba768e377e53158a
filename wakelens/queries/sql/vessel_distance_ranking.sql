SELECT mmsi, row_number() OVER (ORDER BY total_km DESC, mmsi NULLS LAST) AS place, reports, total_km FROM feed_totals
