-- missing_trace_hours
SELECT l.link, h.hour_start
FROM (SELECT DISTINCT link FROM trace_files) l,
     (SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM trace_files) h
WHERE NOT EXISTS (SELECT 1 FROM trace_files f WHERE f.link = l.link AND f.hour_start = h.hour_start)
