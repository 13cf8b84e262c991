WITH sb AS (
  SELECT event_id, event_date, coalesce(industry, 'unknown') AS industry,
         coalesce(breach_type, 'unknown') AS breach_type, records_affected, location,
         coalesce(contains(lower(breach_type), 'ransom'), false) AS ransomware_flag,
         coalesce(records_affected, 0) >= 1000000 AS mega_breach, source_url
  FROM breach_store WHERE event_date IS NOT NULL),
sk AS (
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
tr AS (
  SELECT b.event_id, b.event_date, b.industry, b.breach_type, b.ransomware_flag,
         coalesce(w.kev_added_30d, 0) AS kev_added_30d, coalesce(w.kev_added_90d, 0) AS kev_added_90d,
         c.avg_cvss AS avg_cvss_recent, b.mega_breach AS target_high_impact
  FROM sb b
  LEFT JOIN win w ON w.period_start = CAST(date_trunc('month', b.event_date) AS DATE)
  LEFT JOIN cvss c ON c.period_start = w.period_start)
SELECT * FROM tr ORDER BY event_date DESC, event_id LIMIT 2000
