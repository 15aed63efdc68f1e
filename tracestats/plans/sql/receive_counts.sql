-- receive_counts
SELECT host, n FROM receive_counts
