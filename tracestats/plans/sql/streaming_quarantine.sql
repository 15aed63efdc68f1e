-- streaming_quarantine
SELECT path, line_no, line, reject_reason FROM records WHERE reject_reason IS NOT NULL
