-- hourly_archive_job
, timed AS (
  SELECT DISTINCT path, line_no, line, t[2] AS moment FROM tokens
  WHERE len(t) >= 5 AND regexp_full_match(t[2], '[0-9]{1,10}(\.[0-9]{1,6})?')
), placed AS (
  SELECT link, path, line_no, line,
         CAST(split_part(moment, '.', 1) AS BIGINT) * 1000000 + CAST(rpad(split_part(moment, '.', 2), 6, '0') AS BIGINT) AS micros
  FROM timed JOIN first_delivery USING (path)
)
SELECT link, make_timestamp(micros // 3600000000 * 3600000000) AS hour_start,
       row_number() OVER (PARTITION BY link, micros // 3600000000 ORDER BY micros, path, line_no) AS line_no,
       make_timestamp(micros) AS recorded_at, line
FROM placed
