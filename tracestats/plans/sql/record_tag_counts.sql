-- record_tag_counts
SELECT tag, count(*) AS n, count(*) FILTER (WHERE reject_reason IS NULL) AS n_clean
FROM records GROUP BY tag
