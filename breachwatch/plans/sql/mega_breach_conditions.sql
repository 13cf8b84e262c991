WITH sb AS (
  SELECT event_date, CAST(date_trunc('month', event_date) AS DATE) AS month, coalesce(industry, 'unknown') AS industry,
         coalesce(breach_type, 'unknown') AS breach_type, records_affected, location,
         coalesce(contains(lower(breach_type), 'ransom'), false) AS ransomware_flag,
         coalesce(records_affected, 0) >= 1000000 AS mega_breach
  FROM breach_store WHERE event_date IS NOT NULL),
total AS (SELECT count(*) FILTER (WHERE mega_breach) / count(*) AS rate FROM sb),
rates AS (
  SELECT concat_ws(',', CASE WHEN grouping(industry) = 0 THEN 'industry' END,
                   CASE WHEN grouping(breach_type) = 0 THEN 'breach_type' END,
                   CASE WHEN grouping(location) = 0 THEN 'location' END) AS conditions,
         industry, breach_type, location, count(*) AS breaches, count(*) FILTER (WHERE mega_breach) AS mega_breaches
  FROM sb GROUP BY CUBE (industry, breach_type, location))
SELECT *, mega_breaches / breaches AS mega_rate, mega_breaches / breaches / nullif((SELECT rate FROM total), 0) AS lift
FROM rates
