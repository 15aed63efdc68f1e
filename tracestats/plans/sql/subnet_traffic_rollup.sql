-- subnet_traffic_rollup
SELECT 0 AS level, CAST(NULL AS VARCHAR) AS prefix, CAST(sum(bytes_sent) AS BIGINT) AS bytes_sent,
       CAST(sum(bytes_received) AS BIGINT) AS bytes_received, count(*) AS n_hosts FROM host_traffic
UNION ALL
SELECT lvl, array_to_string(string_split(host, '.')[1:lvl], '.'), CAST(sum(bytes_sent) AS BIGINT),
       CAST(sum(bytes_received) AS BIGINT), count(*)
FROM host_traffic, (SELECT unnest([1, 2, 3]) AS lvl) GROUP BY 1, 2
UNION ALL
SELECT 4, host, bytes_sent, bytes_received, 1 FROM host_traffic
