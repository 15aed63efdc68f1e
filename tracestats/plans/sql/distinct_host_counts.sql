-- distinct_host_counts
SELECT (SELECT count(DISTINCT host) FROM endpoint_hosts) AS n_endpoint_hosts,
       (SELECT count(DISTINCT host) FROM receiver_hosts) AS n_receivers,
       (SELECT count(DISTINCT host) FROM traffic_legs) AS n_traffic_hosts
