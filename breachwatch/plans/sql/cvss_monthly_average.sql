WITH cvss AS (
  SELECT CAST(date_trunc('month', timezone('UTC', published_date)) AS DATE) AS period_start,
         avg(cvss_base_score) AS avg_cvss
  FROM cve_store WHERE cvss_base_score IS NOT NULL AND published_date IS NOT NULL GROUP BY 1)
SELECT * FROM cvss
