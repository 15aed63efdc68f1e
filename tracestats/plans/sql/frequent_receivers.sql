-- frequent_receivers
SELECT host, n FROM receive_counts WHERE n >= 100 ORDER BY n DESC, host
