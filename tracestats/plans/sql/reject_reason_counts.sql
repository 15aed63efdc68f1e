-- reject_reason_counts
SELECT coalesce(reject_reason, 'clean') AS status, count(*) AS n,
       count(*) / (SELECT count(*) FROM records) AS share
FROM records GROUP BY 1
