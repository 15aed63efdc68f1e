-- deduplicated_host_traffic
SELECT host, CAST(sum(s) AS BIGINT) AS bytes_sent, CAST(sum(r) AS BIGINT) AS bytes_received
FROM (
  SELECT sender AS host, n_bytes AS s, 0 AS r FROM (SELECT DISTINCT ON (path, line_no) * FROM clean)
  UNION ALL
  SELECT receiver, 0, n_bytes FROM (SELECT DISTINCT ON (path, line_no) * FROM clean)
) GROUP BY host
