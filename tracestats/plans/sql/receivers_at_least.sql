-- receivers_at_least
SELECT host, bytes_received FROM host_traffic WHERE bytes_received // 1000000 >= 1500 ORDER BY bytes_received DESC, host
