-- traffic_legs
SELECT host, bytes_sent, bytes_received FROM traffic_legs
