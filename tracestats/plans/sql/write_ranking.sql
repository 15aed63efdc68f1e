-- write_ranking
SELECT concat_ws(chr(9), host, bytes_sent) AS line FROM host_traffic ORDER BY bytes_sent DESC, host
