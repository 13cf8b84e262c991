WITH bb AS (SELECT DISTINCT * FROM breach_batches)
SELECT 'breach_store' AS table_name, 'duplicate_key' AS rule, 'event_id' AS column_name,
       CAST((SELECT count(*) FROM (SELECT event_id FROM breach_store GROUP BY event_id HAVING count(*) > 1)) AS BIGINT) AS violations
UNION ALL SELECT 'breach_store', 'null_column', 'event_id', CAST((SELECT count(*) FROM breach_store WHERE event_id IS NULL) AS BIGINT)
UNION ALL SELECT 'breach_store', 'null_column', 'ingested_at', CAST((SELECT count(*) FROM breach_store WHERE ingested_at IS NULL) AS BIGINT)
UNION ALL SELECT 'kev_store', 'duplicate_key', 'cve_id,date_added',
       CAST((SELECT count(*) FROM (SELECT 1 FROM kev_store GROUP BY cve_id, date_added HAVING count(*) > 1)) AS BIGINT)
UNION ALL SELECT 'kev_store', 'null_column', 'cve_id', CAST((SELECT count(*) FROM kev_store WHERE cve_id IS NULL) AS BIGINT)
UNION ALL SELECT 'kev_store', 'null_column', 'date_added', CAST((SELECT count(*) FROM kev_store WHERE date_added IS NULL) AS BIGINT)
UNION ALL SELECT 'kev_store', 'null_column', 'ingested_at', CAST((SELECT count(*) FROM kev_store WHERE ingested_at IS NULL) AS BIGINT)
UNION ALL SELECT 'cve_store', 'duplicate_key', 'cve_id',
       CAST((SELECT count(*) FROM (SELECT 1 FROM cve_store GROUP BY cve_id HAVING count(*) > 1)) AS BIGINT)
UNION ALL SELECT 'cve_store', 'null_column', 'cve_id', CAST((SELECT count(*) FROM cve_store WHERE cve_id IS NULL) AS BIGINT)
UNION ALL SELECT 'cve_store', 'null_column', 'updated_at', CAST((SELECT count(*) FROM cve_store WHERE updated_at IS NULL) AS BIGINT)
UNION ALL SELECT 'breach_batches', 'duplicate_key', 'batch_id,event_id',
       CAST((SELECT count(*) FROM (SELECT 1 FROM bb GROUP BY batch_id, event_id HAVING count(*) > 1)) AS BIGINT)
UNION ALL SELECT 'breach_batches', 'null_column', 'event_id', CAST((SELECT count(*) FROM bb WHERE (event_id IS NULL OR regexp_replace(event_id, '^[\s\x{000B}\x{0085}\p{Z}]+|[\s\x{000B}\x{0085}\p{Z}]+$', '', 'g') = '')) AS BIGINT)
UNION ALL SELECT 'breach_batches', 'null_column', 'event_date', CAST((SELECT count(*) FROM bb WHERE (CASE WHEN regexp_matches(regexp_replace(event_date, '^[\s\x{000B}\x{0085}\p{Z}]+|[\s\x{000B}\x{0085}\p{Z}]+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}$') THEN CAST(try_strptime(regexp_replace(event_date, '^[\s\x{000B}\x{0085}\p{Z}]+|[\s\x{000B}\x{0085}\p{Z}]+$', '', 'g'), '%m/%d/%Y') AS DATE) WHEN regexp_matches(regexp_replace(event_date, '^[\s\x{000B}\x{0085}\p{Z}]+|[\s\x{000B}\x{0085}\p{Z}]+$', '', 'g'), '^\d{4}-\d{2}-\d{2}([T ].*)?$') THEN CAST(try_strptime(substr(regexp_replace(event_date, '^[\s\x{000B}\x{0085}\p{Z}]+|[\s\x{000B}\x{0085}\p{Z}]+$', '', 'g'), 1, 10), '%Y-%m-%d') AS DATE) END) IS NULL) AS BIGINT)
