WITH sk AS (
  SELECT cve_id, vendor_project, product, vulnerability_name, date_added, due_date,
         coalesce(lower(known_ransomware_campaign_use) IN ('yes', 'true', '1'), false) AS known_ransomware_campaign_use,
         notes, source_url
  FROM (SELECT *, row_number() OVER (PARTITION BY cve_id ORDER BY date_added DESC) AS rn FROM kev_store)
  WHERE rn = 1),
spine AS (
  SELECT CAST(range AS DATE) AS period_start
  FROM range(TIMESTAMP '2023-12-01', TIMESTAMP '2026-12-02', INTERVAL 1 MONTH)),
win AS (
  SELECT s.period_start,
         CAST(count(k.cve_id) FILTER (WHERE k.date_added < s.period_start + INTERVAL 30 DAY) AS BIGINT) AS kev_added_30d,
         CAST(count(k.cve_id) AS BIGINT) AS kev_added_90d
  FROM spine s LEFT JOIN sk k
    ON k.date_added >= s.period_start AND k.date_added < s.period_start + INTERVAL 90 DAY
  GROUP BY s.period_start),
cvss AS (
  SELECT CAST(date_trunc('month', timezone('UTC', published_date)) AS DATE) AS period_start,
         avg(cvss_base_score) AS avg_cvss
  FROM cve_store WHERE cvss_base_score IS NOT NULL AND published_date IS NOT NULL GROUP BY 1),
adds AS (SELECT CAST(date_trunc('month', date_added) AS DATE) AS period_start, count(*) AS n FROM sk GROUP BY 1),
pressure AS (
  SELECT s.period_start AS month, coalesce(a.n, 0)::DOUBLE AS added, c.avg_cvss AS cvss
  FROM spine s LEFT JOIN adds a USING (period_start) LEFT JOIN cvss c USING (period_start)
  WHERE s.period_start < DATE '2026-12-01'),
breaches AS (
  SELECT CAST(date_trunc('month', event_date) AS DATE) AS month, count(*) AS n,
         avg(coalesce(contains(lower(breach_type), 'ransom'), false)::INT) AS ransomware,
         avg((coalesce(records_affected, 0) >= 1000000)::INT) AS mega
  FROM breach_store WHERE event_date IS NOT NULL GROUP BY 1),
causes AS (
  SELECT 'kev_added_count' AS pressure, month, added AS x FROM pressure
  UNION ALL SELECT 'avg_cvss_recent', month, cvss FROM pressure),
effects AS (
  SELECT 'breach_count' AS impact, p.month, coalesce(b.n, 0)::DOUBLE AS y FROM pressure p LEFT JOIN breaches b USING (month)
  UNION ALL SELECT 'ransomware_share', p.month, ransomware FROM pressure p JOIN breaches b USING (month)
  UNION ALL SELECT 'mega_breach_rate', p.month, mega FROM pressure p JOIN breaches b USING (month)),
grid AS (
  SELECT * FROM (SELECT DISTINCT pressure FROM causes), (VALUES ('breach_count'), ('ransomware_share'), ('mega_breach_rate')) AS i(impact),
                range(0, 13) AS l(lag)),
pairs AS (
  SELECT g.pressure, g.impact, g.lag, x, y FROM grid g JOIN causes c ON c.pressure = g.pressure
  JOIN effects e ON e.impact = g.impact AND e.month = c.month + to_months(g.lag::INT)
  WHERE x IS NOT NULL AND y IS NOT NULL)
SELECT g.pressure, g.impact, g.lag::INT AS lag, count(x) AS months,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM grid g LEFT JOIN pairs p ON p.pressure = g.pressure AND p.impact = g.impact AND p.lag = g.lag
GROUP BY g.pressure, g.impact, g.lag
