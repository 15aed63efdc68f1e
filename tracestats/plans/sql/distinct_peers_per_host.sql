-- distinct_peers_per_host
SELECT host,
       count(DISTINCT peer) FILTER (WHERE s = 1) AS n_sent_to,
       count(DISTINCT peer) FILTER (WHERE s = 0) AS n_received_from,
       count(DISTINCT peer) AS n_peers
FROM (SELECT sender AS host, receiver AS peer, 1 AS s FROM clean UNION ALL SELECT receiver, sender, 0 FROM clean)
GROUP BY host
