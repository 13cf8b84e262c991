WITH sb AS (
  SELECT event_id, event_date, coalesce(industry, 'unknown') AS industry,
         coalesce(breach_type, 'unknown') AS breach_type, records_affected, location,
         coalesce(contains(lower(breach_type), 'ransom'), false) AS ransomware_flag,
         coalesce(records_affected, 0) >= 1000000 AS mega_breach, source_url
  FROM breach_store WHERE event_date IS NOT NULL)
SELECT event_id, event_date, industry, breach_type, records_affected, location, ransomware_flag,
       mega_breach, source_url, TIMESTAMPTZ '2026-12-15 00:00:00+00' AS updated_at FROM sb
