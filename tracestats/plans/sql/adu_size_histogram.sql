-- adu_size_histogram
SELECT direction, CAST(bucket AS INTEGER) AS bucket, count(*) AS n, CAST(sum(n_bytes) AS BIGINT) AS n_bytes
FROM (
  SELECT direction, n_bytes,
         CASE WHEN n_bytes < 0 THEN -2 WHEN n_bytes = 0 THEN -1
              WHEN (CAST(1 AS HUGEINT) << b) > n_bytes THEN b - 1
              WHEN (CAST(1 AS HUGEINT) << (b + 1)) <= n_bytes THEN b + 1
              ELSE b END AS bucket
  FROM (SELECT direction, n_bytes,
               CASE WHEN n_bytes >= 1 THEN CAST(floor(log2(n_bytes)) AS INTEGER) ELSE 0 END AS b FROM clean)
) GROUP BY direction, bucket
