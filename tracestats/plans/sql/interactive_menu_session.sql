-- interactive_menu_session
SELECT q.request_id, CAST(p.pos AS INTEGER) AS position, p.host, p.bytes_sent, p.bytes_received
FROM requests q JOIN (SELECT row_number() OVER (ORDER BY bytes_sent DESC, host) AS pos, * FROM host_traffic) p
  ON (q.choice = 1 AND p.pos <= q.n) OR (q.choice = 3 AND p.bytes_sent >= CAST(q.n AS BIGINT) * 1000000)
WHERE q.ok AND q.choice IN (1, 3)
UNION ALL
SELECT q.request_id, CAST(p.pos AS INTEGER), p.host, p.bytes_sent, p.bytes_received
FROM requests q JOIN (SELECT row_number() OVER (ORDER BY bytes_received DESC, host) AS pos, * FROM host_traffic) p
  ON (q.choice = 2 AND p.pos <= q.n) OR (q.choice = 4 AND p.bytes_received >= CAST(q.n AS BIGINT) * 1000000)
WHERE q.ok AND q.choice IN (2, 4)
UNION ALL
SELECT q.request_id, 1, h.host, h.bytes_sent, h.bytes_received
FROM requests q JOIN host_traffic h ON h.host = q.a
WHERE q.ok AND q.choice = 5
