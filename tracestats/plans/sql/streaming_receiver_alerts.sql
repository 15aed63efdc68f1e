-- streaming_receiver_alerts
SELECT host, bytes_received FROM host_traffic WHERE bytes_received >= 1500000000
