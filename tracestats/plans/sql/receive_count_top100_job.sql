-- receive_count_top100_job
SELECT host, n FROM receive_counts ORDER BY n DESC, host LIMIT 100
