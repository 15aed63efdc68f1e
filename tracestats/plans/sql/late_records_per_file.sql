-- late_records_per_file
SELECT p.path, count(*) AS n_timed,
       count(*) FILTER (WHERE p.record_micros < epoch_us(f.hour_start)) AS n_late,
       max(CASE WHEN p.record_micros < epoch_us(f.hour_start)
                THEN (epoch_us(f.hour_start) - p.record_micros) / 1000000 END) AS max_late_seconds
FROM parsed p JOIN first_delivery f ON p.path = f.path
WHERE p.record_micros IS NOT NULL
GROUP BY p.path
