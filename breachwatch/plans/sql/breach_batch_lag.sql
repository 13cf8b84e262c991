WITH b AS (SELECT DISTINCT * FROM breach_batches),
r AS (SELECT batch_id, CAST(timezone('UTC', loaded_at) AS DATE) - (CASE WHEN regexp_matches(regexp_replace(event_date, '^[\s\x{000B}\x{0085}\p{Z}]+|[\s\x{000B}\x{0085}\p{Z}]+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}$') THEN CAST(try_strptime(regexp_replace(event_date, '^[\s\x{000B}\x{0085}\p{Z}]+|[\s\x{000B}\x{0085}\p{Z}]+$', '', 'g'), '%m/%d/%Y') AS DATE) WHEN regexp_matches(regexp_replace(event_date, '^[\s\x{000B}\x{0085}\p{Z}]+|[\s\x{000B}\x{0085}\p{Z}]+$', '', 'g'), '^\d{4}-\d{2}-\d{2}([T ].*)?$') THEN CAST(try_strptime(substr(regexp_replace(event_date, '^[\s\x{000B}\x{0085}\p{Z}]+|[\s\x{000B}\x{0085}\p{Z}]+$', '', 'g'), 1, 10), '%Y-%m-%d') AS DATE) END) AS lag FROM b)
SELECT batch_id, CAST(count(*) AS BIGINT) AS rows, CAST(count(lag) AS BIGINT) AS dated_rows,
       CAST(round(median(lag)) AS BIGINT) AS median_lag_days, CAST(max(lag) AS BIGINT) AS max_lag_days,
       CAST(count(*) FILTER (WHERE lag > 365) AS BIGINT) AS late_rows,
       CAST(count(*) FILTER (WHERE lag < 0) AS BIGINT) AS future_rows
FROM r GROUP BY batch_id
