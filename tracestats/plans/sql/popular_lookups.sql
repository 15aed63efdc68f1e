-- popular_lookups
SELECT a AS ip, count(*) AS n_requests, count(DISTINCT session_id) AS n_sessions
FROM requests WHERE choice = 5 AND argument IS NOT NULL GROUP BY a
