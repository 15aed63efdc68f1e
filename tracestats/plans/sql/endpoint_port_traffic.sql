-- endpoint_port_traffic
SELECT host, port, CAST(sum(s) AS BIGINT) AS bytes_sent, CAST(sum(r) AS BIGINT) AS bytes_received,
       CAST(sum(c) AS BIGINT) AS n_records
FROM (
  SELECT left_host AS host, left_port AS port,
         CASE WHEN direction = '>' THEN n_bytes ELSE 0 END AS s,
         CASE WHEN direction = '<' THEN n_bytes ELSE 0 END AS r, 1 AS c FROM clean
  UNION ALL
  SELECT right_host, right_port,
         CASE WHEN direction = '<' THEN n_bytes ELSE 0 END,
         CASE WHEN direction = '>' THEN n_bytes ELSE 0 END,
         CASE WHEN left_endpoint = right_endpoint THEN 0 ELSE 1 END FROM clean
) GROUP BY host, port
