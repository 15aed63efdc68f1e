-- top_host_pairs
SELECT sender, receiver, CAST(sum(n_bytes) AS BIGINT) AS n_bytes, count(*) AS n_records
FROM clean GROUP BY sender, receiver ORDER BY n_bytes DESC, sender, receiver LIMIT 10
