WITH sk AS (
  SELECT cve_id, vendor_project, product, vulnerability_name, date_added, due_date,
         coalesce(lower(known_ransomware_campaign_use) IN ('yes', 'true', '1'), false) AS known_ransomware_campaign_use,
         notes, source_url
  FROM (SELECT *, row_number() OVER (PARTITION BY cve_id ORDER BY date_added DESC) AS rn FROM kev_store)
  WHERE rn = 1)
SELECT CAST(date_trunc('month', date_added) AS DATE) AS period_start, CAST(count(*) AS BIGINT) AS kev_added_count
FROM sk GROUP BY 1
