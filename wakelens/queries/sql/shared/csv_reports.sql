WITH split AS (
    SELECT file_name,
           [nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM ais_csv_lines
    WHERE line_no > 1 AND trim(line_text) <> ''
), typed AS (
    SELECT file_name, fields[1] AS ts_text, fields[2] AS mobile_type, fields[3] AS mmsi,
           try_cast(trim(fields[4]) AS FLOAT) AS lat, try_cast(trim(fields[5]) AS FLOAT) AS lon
    FROM split
)
SELECT *, report_epoch(ts_text) AS epoch_s FROM typed
