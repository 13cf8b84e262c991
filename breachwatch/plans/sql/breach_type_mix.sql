WITH sb AS (
  SELECT event_id, event_date, coalesce(industry, 'unknown') AS industry,
         coalesce(breach_type, 'unknown') AS breach_type, records_affected, location,
         coalesce(contains(lower(breach_type), 'ransom'), false) AS ransomware_flag,
         coalesce(records_affected, 0) >= 1000000 AS mega_breach, source_url
  FROM breach_store WHERE event_date IS NOT NULL)
SELECT CAST(date_trunc('month', event_date) AS DATE) AS period_start, industry, breach_type,
       CAST(count(*) AS BIGINT) AS breaches, CAST(sum(coalesce(records_affected, 0)) AS BIGINT) AS records_total
FROM sb GROUP BY 1, 2, 3
