-- host_first_last_seen
SELECT host, make_timestamp(min(m)) AS first_seen, make_timestamp(max(m)) AS last_seen, count(*) AS n_records
FROM (
  SELECT sender AS host, record_micros AS m FROM clean WHERE record_micros IS NOT NULL
  UNION ALL
  SELECT receiver, record_micros FROM clean WHERE record_micros IS NOT NULL AND sender <> receiver
) GROUP BY host
