SELECT (floor(epoch_s / 900)::BIGINT - back) * 900 AS window_start_s, mobile_type,
       count(DISTINCT (mmsi, epoch_s, lat, lon)) AS reports, count(DISTINCT [mmsi]) AS vessels
FROM (SELECT *, unnest(range(4)) AS back FROM feed_positions)
GROUP BY ALL
