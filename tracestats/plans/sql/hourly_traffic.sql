-- hourly_traffic
SELECT make_timestamp((record_micros // 3600000000) * 3600000000) AS hour_start,
       count(*) AS n_records, CAST(sum(n_bytes) AS BIGINT) AS n_bytes
FROM clean WHERE record_micros IS NOT NULL GROUP BY 1
