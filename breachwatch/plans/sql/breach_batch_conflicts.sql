SELECT batch_id, event_id, CAST(count(*) AS BIGINT) AS rows, min(line_no) AS first_line,
       max(line_no) AS winning_line
FROM (SELECT DISTINCT * FROM breach_batches WHERE event_id IS NOT NULL)
GROUP BY batch_id, event_id HAVING count(*) >= 2
