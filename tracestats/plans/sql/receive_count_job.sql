-- receive_count_job
SELECT host, n FROM receive_counts
