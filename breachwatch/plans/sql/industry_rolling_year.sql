WITH sb AS (
  SELECT event_date, CAST(date_trunc('month', event_date) AS DATE) AS month, coalesce(industry, 'unknown') AS industry,
         coalesce(breach_type, 'unknown') AS breach_type, records_affected, location,
         coalesce(contains(lower(breach_type), 'ransom'), false) AS ransomware_flag,
         coalesce(records_affected, 0) >= 1000000 AS mega_breach
  FROM breach_store WHERE event_date IS NOT NULL),
spine AS (
  SELECT industry, CAST(unnest(range(CAST(min(month) AS TIMESTAMP), (SELECT max(month) FROM sb) + INTERVAL 1 DAY,
                                     INTERVAL 1 MONTH)) AS DATE) AS period_start
  FROM sb GROUP BY industry),
years AS (
  SELECT p.period_start, p.industry, count(sb.month) AS breaches, count(*) FILTER (WHERE ransomware_flag) AS ransomware,
         count(*) FILTER (WHERE mega_breach) AS mega, CAST(round(median(records_affected)) AS BIGINT) AS median_records
  FROM spine p LEFT JOIN sb ON sb.industry = p.industry
    AND sb.month BETWEEN p.period_start - INTERVAL 11 MONTH AND p.period_start
  GROUP BY ALL)
SELECT y.period_start, y.industry, y.breaches AS breaches_12m,
       CASE WHEN y.breaches = 0 THEN 0 ELSE y.ransomware / y.breaches END AS ransomware_share_12m,
       y.mega AS mega_breaches_12m, y.median_records AS median_records_12m, y.breaches - b.breaches AS change_12m
FROM years y LEFT JOIN years b ON b.industry = y.industry AND b.period_start = y.period_start - INTERVAL 12 MONTH
