WITH b AS (SELECT DISTINCT * FROM breach_batches),
ids AS (SELECT DISTINCT batch_id, event_id FROM b WHERE event_id IS NOT NULL),
f AS (SELECT event_id, min(batch_id) AS first_batch FROM ids GROUP BY event_id),
per_id AS (
  SELECT i.batch_id,
         count(*) FILTER (WHERE s.event_id IS NOT NULL) AS corrections,
         count(*) FILTER (WHERE s.event_id IS NULL AND i.batch_id = f.first_batch) AS new_events
  FROM ids i JOIN f USING (event_id) LEFT JOIN (SELECT DISTINCT event_id FROM breach_store) s USING (event_id)
  GROUP BY i.batch_id)
SELECT b.batch_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE (b.event_id IS NULL OR regexp_replace(b.event_id, '^[\s\x{000B}\x{0085}\p{Z}]+|[\s\x{000B}\x{0085}\p{Z}]+$', '', 'g') = '')) AS BIGINT) AS null_ids,
       CAST(count(*) FILTER (WHERE (CASE WHEN regexp_matches(regexp_replace(b.event_date, '^[\s\x{000B}\x{0085}\p{Z}]+|[\s\x{000B}\x{0085}\p{Z}]+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}$') THEN CAST(try_strptime(regexp_replace(b.event_date, '^[\s\x{000B}\x{0085}\p{Z}]+|[\s\x{000B}\x{0085}\p{Z}]+$', '', 'g'), '%m/%d/%Y') AS DATE) WHEN regexp_matches(regexp_replace(b.event_date, '^[\s\x{000B}\x{0085}\p{Z}]+|[\s\x{000B}\x{0085}\p{Z}]+$', '', 'g'), '^\d{4}-\d{2}-\d{2}([T ].*)?$') THEN CAST(try_strptime(substr(regexp_replace(b.event_date, '^[\s\x{000B}\x{0085}\p{Z}]+|[\s\x{000B}\x{0085}\p{Z}]+$', '', 'g'), 1, 10), '%Y-%m-%d') AS DATE) END) IS NULL) AS BIGINT) AS bad_dates,
       CAST(count(*) FILTER (WHERE NOT coalesce(regexp_matches(regexp_replace(b.records_affected, '^[\s\x{000B}\x{0085}\p{Z}]+|[\s\x{000B}\x{0085}\p{Z}]+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)$'), false)) AS BIGINT) AS bad_counts,
       CAST(coalesce(any_value(p.corrections), 0) AS BIGINT) AS corrections,
       CAST(coalesce(any_value(p.new_events), 0) AS BIGINT) AS new_events
FROM b LEFT JOIN per_id p USING (batch_id) GROUP BY b.batch_id
