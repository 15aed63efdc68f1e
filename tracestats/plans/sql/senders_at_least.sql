-- senders_at_least
SELECT host, bytes_sent FROM host_traffic WHERE bytes_sent // 1000000 >= 2000 ORDER BY bytes_sent DESC, host
