WITH horizons AS (
    SELECT file_day,
           max(max(epoch_s)) OVER (ORDER BY file_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 7200 AS from_s
    FROM feed_positions
    GROUP BY file_day
)
SELECT floor(epoch_s / 3600)::BIGINT * 3600 AS hour_start_s,
       count(*) FILTER ((epoch_s < from_s) IS NOT TRUE) AS on_time, count(*) FILTER (epoch_s < from_s) AS late
FROM feed_positions JOIN horizons USING (file_day)
GROUP BY ALL
