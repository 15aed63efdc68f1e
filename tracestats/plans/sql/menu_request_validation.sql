-- menu_request_validation
SELECT request_id, CASE
    WHEN choice = 0 THEN 'export'
    WHEN choice = 6 THEN 'exit'
    WHEN choice NOT BETWEEN 1 AND 5 THEN 'bad_choice'
    WHEN NOT ok THEN 'bad_argument'
    WHEN choice = 5 AND NOT EXISTS (SELECT 1 FROM host_traffic h WHERE h.host = q.a) THEN 'not_found'
    ELSE 'ok' END AS status
FROM requests q
