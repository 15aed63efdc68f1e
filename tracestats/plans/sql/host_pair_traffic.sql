-- host_pair_traffic
SELECT sender, receiver, count(*) AS n_records, CAST(sum(n_bytes) AS BIGINT) AS n_bytes
FROM clean GROUP BY sender, receiver
