-- receiver_hosts
SELECT host FROM receiver_hosts
