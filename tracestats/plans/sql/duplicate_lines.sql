-- duplicate_lines
SELECT line, CAST(sum(c) AS BIGINT) AS n_rows, count(DISTINCT path) AS n_paths, count(*) AS n_positions
FROM (SELECT line, path, line_no, count(*) AS c FROM adu_lines GROUP BY line, path, line_no)
GROUP BY line HAVING sum(c) >= 2
