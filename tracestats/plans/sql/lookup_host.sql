-- lookup_host
SELECT host, bytes_sent, bytes_received FROM host_traffic WHERE host = '198.18.0.10'
