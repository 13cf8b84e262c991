WITH e AS (SELECT DISTINCT * FROM kev_entries),
r AS (SELECT cveID AS cve_id, (CASE WHEN regexp_matches(regexp_replace(dateAdded, '^[\s\x{000B}\x{0085}\p{Z}]+|[\s\x{000B}\x{0085}\p{Z}]+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}$') THEN CAST(try_strptime(regexp_replace(dateAdded, '^[\s\x{000B}\x{0085}\p{Z}]+|[\s\x{000B}\x{0085}\p{Z}]+$', '', 'g'), '%m/%d/%Y') AS DATE) WHEN regexp_matches(regexp_replace(dateAdded, '^[\s\x{000B}\x{0085}\p{Z}]+|[\s\x{000B}\x{0085}\p{Z}]+$', '', 'g'), '^\d{4}-\d{2}-\d{2}([T ].*)?$') THEN CAST(try_strptime(substr(regexp_replace(dateAdded, '^[\s\x{000B}\x{0085}\p{Z}]+|[\s\x{000B}\x{0085}\p{Z}]+$', '', 'g'), 1, 10), '%Y-%m-%d') AS DATE) END) AS date_added, vendorProject AS vendor_project, product,
             vulnerabilityName AS vulnerability_name, shortDescription AS short_description,
             requiredAction AS required_action, (CASE WHEN regexp_matches(regexp_replace(dueDate, '^[\s\x{000B}\x{0085}\p{Z}]+|[\s\x{000B}\x{0085}\p{Z}]+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}$') THEN CAST(try_strptime(regexp_replace(dueDate, '^[\s\x{000B}\x{0085}\p{Z}]+|[\s\x{000B}\x{0085}\p{Z}]+$', '', 'g'), '%m/%d/%Y') AS DATE) WHEN regexp_matches(regexp_replace(dueDate, '^[\s\x{000B}\x{0085}\p{Z}]+|[\s\x{000B}\x{0085}\p{Z}]+$', '', 'g'), '^\d{4}-\d{2}-\d{2}([T ].*)?$') THEN CAST(try_strptime(substr(regexp_replace(dueDate, '^[\s\x{000B}\x{0085}\p{Z}]+|[\s\x{000B}\x{0085}\p{Z}]+$', '', 'g'), 1, 10), '%Y-%m-%d') AS DATE) END) AS due_date,
             knownRansomwareCampaignUse AS known_ransomware_campaign_use, notes,
             'https://www.cisa.gov/sites/default/files/feeds/known_exploited_vulnerabilities.json' AS source_url, fetched_at, snapshot_id, entry_no FROM e),
w AS (SELECT * FROM r WHERE NOT (cve_id IS NULL OR regexp_replace(cve_id, '^[\s\x{000B}\x{0085}\p{Z}]+|[\s\x{000B}\x{0085}\p{Z}]+$', '', 'g') = '') AND date_added IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY cve_id, date_added ORDER BY fetched_at DESC, snapshot_id DESC, entry_no DESC) = 1),
merged AS (
SELECT coalesce(s.cve_id, w.cve_id) AS cve_id, coalesce(s.date_added, w.date_added) AS date_added,
       CASE WHEN w.cve_id IS NOT NULL THEN w.vendor_project ELSE s.vendor_project END AS vendor_project, CASE WHEN w.cve_id IS NOT NULL THEN w.product ELSE s.product END AS product, CASE WHEN w.cve_id IS NOT NULL THEN w.vulnerability_name ELSE s.vulnerability_name END AS vulnerability_name, CASE WHEN w.cve_id IS NOT NULL THEN w.short_description ELSE s.short_description END AS short_description, CASE WHEN w.cve_id IS NOT NULL THEN w.required_action ELSE s.required_action END AS required_action, CASE WHEN w.cve_id IS NOT NULL THEN w.due_date ELSE s.due_date END AS due_date, CASE WHEN w.cve_id IS NOT NULL THEN w.known_ransomware_campaign_use ELSE s.known_ransomware_campaign_use END AS known_ransomware_campaign_use, CASE WHEN w.cve_id IS NOT NULL THEN w.notes ELSE s.notes END AS notes, CASE WHEN w.cve_id IS NOT NULL THEN w.source_url ELSE s.source_url END AS source_url,
       CASE WHEN s.cve_id IS NOT NULL THEN s.ingested_at ELSE w.fetched_at END AS ingested_at
FROM kev_store s FULL JOIN w ON s.cve_id = w.cve_id AND s.date_added = w.date_added),
d AS (SELECT DISTINCT cve_id, attempt, status, body FROM nvd_responses),
last AS (SELECT cve_id, attempt, status, body, CASE WHEN status IS NULL OR status IN (429, 500, 502, 503, 504) THEN CASE WHEN attempt >= 5 THEN 'failed' ELSE 'retry' END
            WHEN status >= 400 THEN 'skip'
            WHEN coalesce(json_valid(body) AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT' AND len(json_keys(TRY_CAST(body AS JSON))) >= 1, false) THEN 'ok'
            ELSE 'skip' END AS outcome,
                count(*) OVER (PARTITION BY cve_id) AS attempts
         FROM d QUALIFY row_number() OVER (PARTITION BY cve_id ORDER BY attempt DESC) = 1),
okv AS (SELECT cve_id, TRY_CAST(body AS JSON)->'vulnerabilities'->0->'cve' AS v FROM last
        WHERE outcome = 'ok' AND json_array_length(TRY_CAST(body AS JSON)->'vulnerabilities') > 0),
sel AS (SELECT cve_id, v,
          CASE WHEN json_array_length(v->'metrics'->'cvssMetricV31') > 0 THEN v->'metrics'->'cvssMetricV31'->0
               WHEN json_array_length(v->'metrics'->'cvssMetricV30') > 0 THEN v->'metrics'->'cvssMetricV30'->0 END AS e3,
          CASE WHEN json_array_length(v->'metrics'->'cvssMetricV2') > 0 THEN v->'metrics'->'cvssMetricV2'->0 END AS e2
        FROM okv),
parsed AS (SELECT cve_id,
          timezone('UTC', TRY_CAST(v->>'published' AS TIMESTAMP)) AS published_date,
          timezone('UTC', TRY_CAST(v->>'lastModified' AS TIMESTAMP)) AS last_modified,
          CASE WHEN TRY_CAST(e3->'cvssData'->>'baseScore' AS DOUBLE) IS NULL AND e2 IS NOT NULL
               THEN TRY_CAST(e2->'cvssData'->>'baseScore' AS DOUBLE) ELSE TRY_CAST(e3->'cvssData'->>'baseScore' AS DOUBLE) END AS cvss_base_score,
          CASE WHEN TRY_CAST(e3->'cvssData'->>'baseScore' AS DOUBLE) IS NULL AND e2 IS NOT NULL
               THEN coalesce(nullif(e2->>'baseSeverity', ''), e2->'cvssData'->>'baseSeverity') ELSE e3->'cvssData'->>'baseSeverity' END AS cvss_severity,
          CASE WHEN TRY_CAST(e3->'cvssData'->>'baseScore' AS DOUBLE) IS NULL AND e2 IS NOT NULL
               THEN e2->'cvssData'->>'accessVector' ELSE e3->'cvssData'->>'attackVector' END AS attack_vector,
          v->'weaknesses'->0->'description'->0->>'value' AS cwe_id
        FROM sel),
wl AS (SELECT cve_id, CAST(row_number() OVER (ORDER BY cve_id) AS INTEGER) AS rank FROM (SELECT DISTINCT cve_id FROM merged) QUALIFY rank <= 2000),
u AS (SELECT * FROM parsed WHERE cve_id IN (SELECT cve_id FROM wl)),
enriched AS (SELECT coalesce(s.cve_id, u.cve_id) AS cve_id,
       CASE WHEN u.cve_id IS NOT NULL THEN u.published_date ELSE s.published_date END AS published_date, CASE WHEN u.cve_id IS NOT NULL THEN u.last_modified ELSE s.last_modified END AS last_modified, CASE WHEN u.cve_id IS NOT NULL THEN u.cvss_base_score ELSE s.cvss_base_score END AS cvss_base_score, CASE WHEN u.cve_id IS NOT NULL THEN u.cvss_severity ELSE s.cvss_severity END AS cvss_severity, CASE WHEN u.cve_id IS NOT NULL THEN u.attack_vector ELSE s.attack_vector END AS attack_vector, CASE WHEN u.cve_id IS NOT NULL THEN u.cwe_id ELSE s.cwe_id END AS cwe_id,
       CASE WHEN s.cve_id IS NOT NULL THEN s.updated_at ELSE TIMESTAMPTZ '2026-12-15 00:00:00+00' END AS updated_at
FROM cve_store s FULL JOIN u ON s.cve_id = u.cve_id),
sk AS (
  SELECT cve_id, vendor_project, product, vulnerability_name, date_added, due_date,
         coalesce(lower(known_ransomware_campaign_use) IN ('yes', 'true', '1'), false) AS known_ransomware_campaign_use,
         notes, source_url
  FROM (SELECT *, row_number() OVER (PARTITION BY cve_id ORDER BY date_added DESC) AS rn FROM merged)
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
  FROM enriched WHERE cvss_base_score IS NOT NULL AND published_date IS NOT NULL GROUP BY 1),
adds AS (SELECT CAST(date_trunc('month', date_added) AS DATE) AS period_start, count(*) AS n FROM sk GROUP BY 1)
SELECT s.period_start, CAST(coalesce(a.n, 0) AS BIGINT) AS kev_added_count, w.kev_added_30d,
       c.avg_cvss AS avg_cvss_recent
FROM spine s LEFT JOIN adds a USING (period_start) LEFT JOIN win w USING (period_start)
LEFT JOIN cvss c USING (period_start)
