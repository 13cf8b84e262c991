WITH listed AS (
  SELECT cve_id, min(date_added) AS first_added, arg_max(coalesce(vendor_project, '<none>'), date_added) AS vendor
  FROM kev_store GROUP BY cve_id),
lags AS (
  SELECT nullif(vendor, '<none>') AS vendor_project,
         date_diff('day', CAST(timezone('UTC', published_date) AS DATE), first_added) AS days
  FROM listed JOIN cve_store USING (cve_id) WHERE published_date IS NOT NULL)
SELECT vendor_project, count(*) AS cves, median(days) AS median_days, count(*) FILTER (WHERE days < 0) AS listed_early,
       count(*) FILTER (WHERE days <= 30) AS within_30d, count(*) FILTER (WHERE days <= 90) AS within_90d
FROM lags GROUP BY vendor_project
