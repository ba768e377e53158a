SELECT image_id, threshold, count(*) AS pixels, count(*) FILTER (level <= threshold) AS black_pixels,
       black_pixels // 10 AS noise_budget,
       sha256(unhex(string_agg(CASE WHEN level > threshold THEN 'FF' ELSE '00' END, '' ORDER BY place))) AS digest
FROM grey_pixels
JOIN (SELECT image_id, min(level) AS threshold FROM grey_levels WHERE 2 * cum_n >= pixels GROUP BY ALL) USING (image_id)
GROUP BY image_id, threshold
