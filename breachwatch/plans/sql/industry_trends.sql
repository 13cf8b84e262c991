WITH sb AS (
  SELECT event_id, event_date, coalesce(industry, 'unknown') AS industry,
         coalesce(breach_type, 'unknown') AS breach_type, records_affected, location,
         coalesce(contains(lower(breach_type), 'ransom'), false) AS ransomware_flag,
         coalesce(records_affected, 0) >= 1000000 AS mega_breach, source_url
  FROM breach_store WHERE event_date IS NOT NULL),
m AS (
  SELECT CAST(date_trunc('month', event_date) AS DATE) AS period_start, industry,
         CAST(count(*) AS BIGINT) AS breach_count,
         CAST(count(*) FILTER (WHERE ransomware_flag) AS BIGINT) AS ransomware_count,
         CAST(count(*) FILTER (WHERE ransomware_flag) AS DOUBLE) / count(*) AS ransomware_share,
         CAST(round(median(records_affected)) AS BIGINT) AS median_records,
         avg(CASE WHEN mega_breach THEN 1.0 ELSE 0.0 END) AS mega_breach_rate
  FROM sb GROUP BY 1, 2)
SELECT period_start, industry, breach_count, median_records FROM m
WHERE industry IN (SELECT DISTINCT industry FROM sb ORDER BY industry LIMIT 5)
