SELECT mmsi, reports, last_s, total_km FROM feed_totals
