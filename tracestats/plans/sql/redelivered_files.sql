-- redelivered_files
SELECT path, count(*) AS n_deliveries, min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
FROM trace_files GROUP BY path HAVING count(*) >= 2
