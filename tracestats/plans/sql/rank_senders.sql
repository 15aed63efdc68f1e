-- rank_senders
SELECT host, bytes_sent FROM host_traffic ORDER BY bytes_sent DESC, host
