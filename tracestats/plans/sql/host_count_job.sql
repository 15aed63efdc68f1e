-- host_count_job
SELECT host, n FROM host_counts
