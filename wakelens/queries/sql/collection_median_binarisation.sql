WITH judged AS (
    SELECT *, (SELECT quantile_disc(level, 0.5) FROM grey_pixels) AS shared_threshold
    FROM grey_pixels
    JOIN (SELECT image_id, quantile_disc(level, 0.5) AS own_threshold FROM grey_pixels GROUP BY ALL) USING (image_id)
)
SELECT image_id, shared_threshold, own_threshold, count(*) FILTER (level <= shared_threshold) AS black_pixels,
       count(*) FILTER ((level <= shared_threshold) <> (level <= own_threshold)) AS changed_pixels
FROM judged
GROUP BY ALL
