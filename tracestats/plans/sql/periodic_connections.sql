-- periodic_connections
, openings AS (
  SELECT DISTINCT regexp_replace(t[3], '\.[^.]*$', '') AS client, regexp_replace(t[5], '\.[^.]*$', '') AS server,
         CAST(split_part(t[2], '.', 1) AS BIGINT) * 1000000 + CAST(rpad(split_part(t[2], '.', 2), 6, '0') AS BIGINT) AS micros
  FROM edge_tokens
  WHERE t[1] = 'SYN:' AND regexp_full_match(t[2], '[0-9]{1,10}(\.[0-9]{1,6})?')
    AND len(string_split(rtrim(t[3], '.'), '.')) = 5 AND len(string_split(rtrim(t[5], '.'), '.')) = 5
), pairs AS (
  SELECT client, server, count(*) AS n, min(micros) AS first, least((max(micros) - min(micros)) // 10000000, 3600) AS longest
  FROM openings GROUP BY client, server HAVING n >= 10 AND longest >= 10
), angles AS (
  SELECT client, server, n, p, 2 * pi() * ((micros - first) / 1e6) / p AS angle
  FROM openings JOIN pairs USING (client, server), unnest(range(10, longest + 1)) AS periods(p)
), strengths AS (
  SELECT client, server, n, p, sqrt(sum(cos(angle)) ** 2 + sum(sin(angle)) ** 2) / n AS strength
  FROM angles GROUP BY client, server, n, p
), best AS (
  SELECT client, server, max(strength) AS top FROM strengths GROUP BY client, server
)
SELECT client, server, n AS n_openings, max(p) AS period_seconds, any_value(top) AS strength
FROM strengths JOIN best USING (client, server) WHERE strength >= top - 1e-6 GROUP BY client, server, n
