WITH sk AS (
  SELECT cve_id, vendor_project, product, vulnerability_name, date_added, due_date,
         coalesce(lower(known_ransomware_campaign_use) IN ('yes', 'true', '1'), false) AS known_ransomware_campaign_use,
         notes, source_url
  FROM (SELECT *, row_number() OVER (PARTITION BY cve_id ORDER BY date_added DESC) AS rn FROM kev_store)
  WHERE rn = 1)
SELECT CAST(date_trunc('month', k.date_added) AS DATE) AS period_start, CAST(count(*) AS BIGINT) AS cves,
       CAST(count(c.cve_id) AS BIGINT) AS enriched, CAST(count(c.cvss_base_score) AS BIGINT) AS scored,
       CAST(count(c.cvss_base_score) AS DOUBLE) / count(*) AS coverage
FROM sk k LEFT JOIN cve_store c ON c.cve_id = k.cve_id GROUP BY 1
