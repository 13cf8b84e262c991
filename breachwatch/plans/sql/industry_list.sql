WITH sb AS (
  SELECT event_id, event_date, coalesce(industry, 'unknown') AS industry,
         coalesce(breach_type, 'unknown') AS breach_type, records_affected, location,
         coalesce(contains(lower(breach_type), 'ransom'), false) AS ransomware_flag,
         coalesce(records_affected, 0) >= 1000000 AS mega_breach, source_url
  FROM breach_store WHERE event_date IS NOT NULL)
SELECT industry, CAST(row_number() OVER (ORDER BY industry) AS INTEGER) AS position,
       row_number() OVER (ORDER BY industry) <= 5 AS default_selected
FROM (SELECT DISTINCT industry FROM sb)
