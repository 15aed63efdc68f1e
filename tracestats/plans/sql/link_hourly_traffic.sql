-- link_hourly_traffic
SELECT f.link, f.hour_start, count(*) AS n_rows,
       count(*) FILTER (WHERE r.reject_reason IS NULL) AS n_clean,
       coalesce(CAST(sum(r.n_bytes) FILTER (WHERE r.reject_reason IS NULL) AS BIGINT), 0) AS clean_bytes
FROM records r LEFT JOIN first_delivery f ON r.path = f.path
GROUP BY 1, 2
