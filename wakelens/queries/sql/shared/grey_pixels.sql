WITH pixels AS (
    SELECT image_id, generate_subscripts(samples, 1) AS place, unnest(samples) AS sample
    FROM (
        SELECT image_id, regexp_extract_all(hex(image.data), repeat('..', image.nchannels)) AS samples
        FROM image_rasters
        WHERE image.height > 0 AND image.width > 0 AND image.nchannels IN (1, 3, 4)
          AND octet_length(image.data) = image.height::HUGEINT * image.width * image.nchannels
    )
)
SELECT image_id, place,
       CASE WHEN length(sample) = 2 THEN ('0x' || sample)::INTEGER
            ELSE (3735 * ('0x' || sample[1:2])::INTEGER + 19235 * ('0x' || sample[3:4])::INTEGER
                  + 9798 * ('0x' || sample[5:6])::INTEGER + 16384) >> 15 END AS level
FROM pixels
