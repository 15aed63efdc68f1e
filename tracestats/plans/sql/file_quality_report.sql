-- file_quality_report
SELECT path, count(*) AS n_rows,
       count(*) FILTER (WHERE reject_reason IS NULL) AS n_clean,
       count(*) FILTER (WHERE reject_reason IS NOT NULL) AS n_rejected,
       count(*) - count(DISTINCT line_no) AS n_repeated_rows,
       max(line_no) AS max_line_no
FROM records GROUP BY path
