-- clean_records
SELECT line, direction, left_host, right_host, n_bytes FROM clean
