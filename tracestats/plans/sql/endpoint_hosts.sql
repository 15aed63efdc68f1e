-- endpoint_hosts
SELECT host FROM endpoint_hosts
