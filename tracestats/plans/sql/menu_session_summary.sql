-- menu_session_summary
SELECT session_id, count(*) AS n_requests, min(asked_at) AS first_asked_at, max(asked_at) AS last_asked_at,
       count(*) FILTER (WHERE choice NOT BETWEEN 0 AND 6 OR (choice BETWEEN 1 AND 5 AND NOT ok)) AS n_invalid,
       bool_or(choice = 6) AS exited
FROM requests GROUP BY session_id
