-- one_way_hosts
SELECT host, CASE WHEN s > 0 THEN 'send_only' ELSE 'receive_only' END AS role,
       CAST(CASE WHEN s > 0 THEN sb ELSE rb END AS BIGINT) AS n_bytes
FROM (
  SELECT host, sum(is_s) AS s, sum(is_r) AS r, sum(sb) AS sb, sum(rb) AS rb FROM (
    SELECT sender AS host, 1 AS is_s, 0 AS is_r, n_bytes AS sb, 0 AS rb FROM clean
    UNION ALL
    SELECT receiver, 0, 1, 0, n_bytes FROM clean
  ) GROUP BY host
) WHERE (s = 0) <> (r = 0)
