-- lookup_hosts_batch
SELECT q.request_id, q.a AS ip, t.host IS NOT NULL AS found, t.bytes_sent, t.bytes_received
FROM requests q LEFT JOIN host_traffic t ON t.host = q.a
WHERE q.choice = 5 AND q.ok
