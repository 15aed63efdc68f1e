-- rejected_lines
SELECT line, reject_reason FROM records WHERE reject_reason IS NOT NULL
