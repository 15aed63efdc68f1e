-- peak_open_connections
SELECT server, CAST(any_value(n_all) AS BIGINT) AS n_connections, max(n_open) AS peak_open,
       make_timestamp(min_by(first_micros, (-n_open, first_micros))) AS peak_at
FROM (
  SELECT a.server, a.first_micros, count(*) AS n_open, any_value(n.n_all) AS n_all
  FROM (SELECT DISTINCT regexp_replace(server, '\.[^.]*$', '') AS server, first_micros FROM connections) a
  JOIN (SELECT regexp_replace(server, '\.[^.]*$', '') AS server, first_micros, last_micros FROM connections) b
    ON a.server = b.server AND a.first_micros BETWEEN b.first_micros AND b.last_micros
  JOIN (SELECT regexp_replace(server, '\.[^.]*$', '') AS server, count(*) AS n_all FROM connections GROUP BY 1) n
    ON a.server = n.server
  GROUP BY a.server, a.first_micros
) GROUP BY server
