-- rank_receivers
SELECT host, bytes_received FROM host_traffic ORDER BY bytes_received DESC, host
