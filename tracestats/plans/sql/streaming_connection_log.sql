-- streaming_connection_log
SELECT first_line_id, link, client, server, make_timestamp(first_micros) AS started_at,
       make_timestamp(last_micros) AS ended_at, bytes_up, bytes_down, n_units, closed
FROM connections
