-- service_port_traffic
SELECT right_port AS port, count(*) AS n_records,
       CAST(sum(CASE WHEN direction = '>' THEN n_bytes ELSE 0 END) AS BIGINT) AS bytes_to_service,
       CAST(sum(CASE WHEN direction = '<' THEN n_bytes ELSE 0 END) AS BIGINT) AS bytes_from_service,
       count(DISTINCT right_host) AS n_servers, count(DISTINCT left_host) AS n_clients
FROM clean GROUP BY right_port
