-- traffic_reconciliation
SELECT *, (n_clean + n_rejected = n_rows AND clean_bytes = total_sent AND clean_bytes = total_received) AS balanced
FROM (SELECT
  (SELECT count(*) FROM records) AS n_rows,
  (SELECT count(*) FROM clean) AS n_clean,
  (SELECT count(*) FROM records WHERE reject_reason IS NOT NULL) AS n_rejected,
  (SELECT coalesce(CAST(sum(n_bytes) AS BIGINT), 0) FROM clean) AS clean_bytes,
  (SELECT coalesce(CAST(sum(bytes_sent) AS BIGINT), 0) FROM host_traffic) AS total_sent,
  (SELECT coalesce(CAST(sum(bytes_received) AS BIGINT), 0) FROM host_traffic) AS total_received,
  (SELECT count(*) FROM host_traffic) AS n_hosts)
