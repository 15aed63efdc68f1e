-- parse_records
SELECT line, n_tokens, tag, left_endpoint, direction, right_endpoint, left_host, right_host, n_bytes, reject_reason FROM records
