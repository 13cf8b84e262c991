WITH wl AS (SELECT cve_id, CAST(row_number() OVER (ORDER BY cve_id) AS INTEGER) AS rank FROM (SELECT DISTINCT cve_id FROM kev_store) QUALIFY rank <= 2000)
SELECT * FROM wl
