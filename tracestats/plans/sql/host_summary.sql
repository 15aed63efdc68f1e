-- host_summary
SELECT coalesce(c.host, r.host, t.host) AS host,
       coalesce(c.n, 0) AS n_appearances,
       coalesce(r.n, 0) AS n_received,
       coalesce(t.bytes_sent, 0) AS bytes_sent,
       coalesce(t.bytes_received, 0) AS bytes_received
FROM host_counts c
FULL JOIN receive_counts r ON c.host = r.host
FULL JOIN host_traffic t ON coalesce(c.host, r.host) = t.host
