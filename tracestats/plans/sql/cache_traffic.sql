-- cache_traffic
SELECT host, bytes_sent, bytes_received FROM host_traffic
