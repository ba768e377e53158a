SELECT mmsi, count(*) AS reports, count(*) / sum(count(*)) OVER () AS share, sum(count(*)) OVER ()::BIGINT AS total_rows
FROM ais_reports
GROUP BY mmsi
QUALIFY share >= 0.005
