-- host_activity_sessions
SELECT host, make_timestamp(min(m)) AS session_start, make_timestamp(max(m)) AS session_end,
       count(*) AS n_records, CAST(sum(s) AS BIGINT) AS bytes_sent, CAST(sum(r) AS BIGINT) AS bytes_received
FROM (
  SELECT *, sum(CASE WHEN prev IS NULL OR m - prev > 1800000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY host ORDER BY rn ROWS UNBOUNDED PRECEDING) AS run
  FROM (
    SELECT *, lag(m) OVER (PARTITION BY host ORDER BY rn) AS prev
    FROM (
      SELECT *, row_number() OVER (PARTITION BY host ORDER BY m, s, r) AS rn
      FROM (
        SELECT sender AS host, record_micros AS m, n_bytes AS s,
               CASE WHEN sender = receiver THEN n_bytes ELSE 0 END AS r
        FROM clean WHERE record_micros IS NOT NULL
        UNION ALL
        SELECT receiver, record_micros, 0, n_bytes FROM clean WHERE record_micros IS NOT NULL AND sender <> receiver
      )
    )
  )
) GROUP BY host, run
