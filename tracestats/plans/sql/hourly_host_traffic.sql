-- hourly_host_traffic
SELECT host, make_timestamp((m // 3600000000) * 3600000000) AS hour_start,
       CAST(sum(s) AS BIGINT) AS bytes_sent, CAST(sum(r) AS BIGINT) AS bytes_received, count(*) AS n_records
FROM (
  SELECT sender AS host, record_micros AS m, n_bytes AS s,
         CASE WHEN sender = receiver THEN n_bytes ELSE 0 END AS r
  FROM clean WHERE record_micros IS NOT NULL
  UNION ALL
  SELECT receiver, record_micros, 0, n_bytes FROM clean WHERE record_micros IS NOT NULL AND sender <> receiver
) GROUP BY 1, 2
