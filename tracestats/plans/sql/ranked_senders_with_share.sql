-- ranked_senders_with_share
SELECT host, bytes_sent, row_number() OVER w AS rank,
       CASE WHEN tot <> 0 THEN bytes_sent / tot END AS share,
       CASE WHEN tot <> 0 THEN sum(bytes_sent) OVER (w ROWS UNBOUNDED PRECEDING) / tot END AS cumulative_share
FROM host_traffic, (SELECT sum(bytes_sent) AS tot FROM host_traffic)
WINDOW w AS (ORDER BY bytes_sent DESC, host)
ORDER BY rank
