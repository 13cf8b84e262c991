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
adds AS (SELECT CAST(date_trunc('month', date_added) AS DATE) AS period_start, count(*) AS n FROM sk GROUP BY 1)
SELECT s.period_start, CAST(coalesce(a.n, 0) AS BIGINT) AS kev_added_count, w.kev_added_30d,
       c.avg_cvss AS avg_cvss_recent
FROM spine s LEFT JOIN adds a USING (period_start) LEFT JOIN win w USING (period_start)
LEFT JOIN cvss c USING (period_start)
