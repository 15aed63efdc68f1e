-- streaming_host_counts
SELECT host, n FROM host_counts
