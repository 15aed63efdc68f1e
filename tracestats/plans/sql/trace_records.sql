-- Typed trace records and per-host totals, written for DuckDB over the tables
-- adu_lines, edge_lines, trace_files and menu_requests.  Every expected-result statement starts
-- with this WITH block and adds one final SELECT.
WITH tokens AS (
  SELECT path, line_no, line, string_split(rtrim(line, ' '), ' ') AS t FROM adu_lines
), parsed AS (
  SELECT path, line_no, line, CAST(len(t) AS INTEGER) AS n_tokens, t[1] AS tag,
         t[3] AS left_endpoint, t[4] AS direction, t[5] AS right_endpoint,
         CASE WHEN contains(t[3], '.') THEN regexp_replace(t[3], '\.[^.]*$', '') END AS left_host,
         CASE WHEN contains(t[5], '.') THEN regexp_replace(t[5], '\.[^.]*$', '') END AS right_host,
         CASE WHEN contains(t[3], '.') THEN regexp_extract(t[3], '[^.]*$') END AS left_port,
         CASE WHEN contains(t[5], '.') THEN regexp_extract(t[5], '[^.]*$') END AS right_port,
         CASE WHEN regexp_full_match(t[6], '[+-]?[0-9]+') THEN TRY_CAST(t[6] AS BIGINT) END AS n_bytes,
         CASE WHEN regexp_full_match(t[2], '[0-9]+(\.[0-9]{1,6})?')
              THEN TRY_CAST(split_part(t[2], '.', 1) AS BIGINT) * 1000000
                   + CAST(rpad(split_part(t[2], '.', 2), 6, '0') AS BIGINT) END AS record_micros
  FROM tokens
), records AS (
  SELECT *, CASE
    WHEN n_tokens < 6 THEN 'too_few_tokens'
    WHEN NOT contains(tag, 'ADU') THEN 'not_adu'
    WHEN len(string_split(rtrim(left_endpoint, '.'), '.')) <> 5 THEN 'bad_left_endpoint'
    WHEN len(string_split(rtrim(right_endpoint, '.'), '.')) <> 5 THEN 'bad_right_endpoint'
    WHEN direction NOT IN ('<', '>') THEN 'bad_direction'
    WHEN n_bytes IS NULL THEN 'bad_bytes' END AS reject_reason
  FROM parsed
), roles AS (
  SELECT *, CASE direction WHEN '>' THEN left_host WHEN '<' THEN right_host END AS sender,
            CASE direction WHEN '>' THEN right_host WHEN '<' THEN left_host END AS receiver
  FROM records
), clean AS (
  SELECT * FROM roles WHERE reject_reason IS NULL
), used AS (
  SELECT * FROM roles WHERE left_host IS NOT NULL AND right_host IS NOT NULL
), endpoint_hosts AS (
  SELECT left_host AS host FROM used UNION ALL SELECT right_host FROM used
), receiver_hosts AS (
  SELECT receiver AS host FROM used WHERE direction IN ('<', '>')
), traffic_legs AS (
  SELECT sender AS host, n_bytes AS bytes_sent, CAST(0 AS BIGINT) AS bytes_received FROM clean
  UNION ALL
  SELECT receiver, 0, n_bytes FROM clean
), host_traffic AS (
  SELECT host, CAST(sum(bytes_sent) AS BIGINT) AS bytes_sent,
         CAST(sum(bytes_received) AS BIGINT) AS bytes_received
  FROM traffic_legs GROUP BY host
), host_counts AS (
  SELECT host, count(*) AS n FROM endpoint_hosts GROUP BY host
), receive_counts AS (
  SELECT host, count(*) AS n FROM receiver_hosts GROUP BY host
), first_delivery AS (
  SELECT path, link, hour_start FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY arrived_at, delivery_id) AS rn FROM trace_files
  ) WHERE rn = 1
), requests AS (
  SELECT request_id, session_id, asked_at, choice, argument, a, TRY_CAST(a AS INTEGER) AS n,
         CASE WHEN choice IN (0, 6) THEN true
              WHEN choice IN (1, 2) THEN coalesce(regexp_full_match(a, '[+-]?[0-9]+') AND TRY_CAST(a AS INTEGER) BETWEEN 1 AND 100, false)
              WHEN choice = 3 THEN coalesce(regexp_full_match(a, '[+-]?[0-9]+') AND TRY_CAST(a AS INTEGER) >= 1000, false)
              WHEN choice = 4 THEN coalesce(regexp_full_match(a, '[+-]?[0-9]+') AND TRY_CAST(a AS INTEGER) >= 100, false)
              WHEN choice = 5 THEN coalesce(len(string_split(rtrim(a, '.'), '.')) = 4, false)
              ELSE false END AS ok
  FROM (SELECT *, trim(argument, chr(32) || chr(9) || chr(13) || chr(10)) AS a FROM menu_requests)
), edge_tokens AS (
  SELECT link, line, min(line_id) AS line_id, string_split(rtrim(line, ' '), ' ') AS t FROM edge_lines GROUP BY link, line
), edge_events AS (
  SELECT link, line_id, t[3] AS client, t[5] AS server, t[4] AS direction,
         CASE t[1] WHEN 'SYN:' THEN 'SYN' WHEN 'END:' THEN 'END' ELSE 'ADU' END AS tag,
         CASE WHEN t[1] NOT IN ('SYN:', 'END:') THEN TRY_CAST(t[6] AS BIGINT) END AS n_bytes,
         CAST(split_part(t[2], '.', 1) AS BIGINT) * 1000000 + CAST(rpad(split_part(t[2], '.', 2), 6, '0') AS BIGINT) AS micros
  FROM edge_tokens
  WHERE regexp_full_match(t[2], '[0-9]{1,10}(\.[0-9]{1,6})?') AND t[4] IN ('<', '>')
    AND len(string_split(rtrim(t[3], '.'), '.')) = 5 AND len(string_split(rtrim(t[5], '.'), '.')) = 5
    AND (t[1] IN ('SYN:', 'END:')
         OR contains(t[1], 'ADU') AND regexp_full_match(t[6], '[+-]?[0-9]+') AND TRY_CAST(t[6] AS BIGINT) IS NOT NULL)
), connections AS (
  SELECT min_by(line_id, (micros, line_id)) AS first_line_id, link, client, server, min(micros) AS first_micros,
         max(micros) AS last_micros,
         CAST(coalesce(sum(n_bytes) FILTER (direction = '>'), 0) AS BIGINT) AS bytes_up,
         CAST(coalesce(sum(n_bytes) FILTER (direction = '<'), 0) AS BIGINT) AS bytes_down,
         count(n_bytes) AS n_units, bool_or(tag = 'END') AS closed
  FROM (
    SELECT *, count(*) FILTER (tag = 'SYN')
                OVER (PARTITION BY link, client, server ORDER BY micros, line_id ROWS UNBOUNDED PRECEDING) AS number
    FROM edge_events
  ) GROUP BY link, client, server, number
)
