-- write_traffic
SELECT concat_ws(chr(9), host, bytes_sent, bytes_received) AS line FROM host_traffic
