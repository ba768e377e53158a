-- A time is well formed if printing it again gives the same text.
CASE WHEN length($1) = 19 AND strftime(try_strptime($1, '%d/%m/%Y %H:%M:%S'), '%d/%m/%Y %H:%M:%S') = $1
     THEN epoch(try_strptime($1, '%d/%m/%Y %H:%M:%S'))::BIGINT END
