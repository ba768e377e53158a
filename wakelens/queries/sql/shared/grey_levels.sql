SELECT image_id, level::INTEGER AS level, coalesce(n, 0) AS n,
       sum(coalesce(n, 0)) OVER (PARTITION BY image_id ORDER BY level)::BIGINT AS cum_n,
       sum(n) OVER (PARTITION BY image_id)::BIGINT AS pixels
FROM (SELECT image_id, unnest(range(256)) AS level FROM (SELECT DISTINCT image_id FROM grey_pixels))
LEFT JOIN (SELECT image_id, level, count(*) AS n FROM grey_pixels GROUP BY ALL) USING (image_id, level)
