-- client_server_pairs
SELECT left_host AS client, right_host AS server,
       count(*) FILTER (WHERE direction = '>') AS requests,
       CAST(coalesce(sum(n_bytes) FILTER (WHERE direction = '>'), 0) AS BIGINT) AS request_bytes,
       count(*) FILTER (WHERE direction = '<') AS responses,
       CAST(coalesce(sum(n_bytes) FILTER (WHERE direction = '<'), 0) AS BIGINT) AS response_bytes,
       count(DISTINCT right_port) AS n_ports
FROM clean GROUP BY left_host, right_host
