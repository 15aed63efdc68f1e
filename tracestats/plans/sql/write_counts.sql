-- write_counts
SELECT concat(host, ': ', n) AS line FROM host_counts
