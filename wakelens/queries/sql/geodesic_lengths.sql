SELECT leg_id, geodesic_km(lat1, lon1, lat2, lon2) AS km FROM supplied_legs
