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
  LEFT JOIN cvss c ON c.period_start = w.period_start),
c AS (SELECT target_high_impact AS cls, count(*) AS n_c FROM tr GROUP BY 1),
t AS (SELECT sum(n_c) AS n, CAST(ceil(0.25 * sum(n_c)) AS BIGINT) AS n_test FROM c),
q0 AS (SELECT cls, n_c, floor(CAST(n_test AS DOUBLE) * n_c / n) AS base,
              CAST(n_test AS DOUBLE) * n_c / n - floor(CAST(n_test AS DOUBLE) * n_c / n) AS frac, n_test FROM c, t),
lft AS (SELECT any_value(n_test) - sum(base) AS extra FROM q0),
q AS (SELECT cls, base + CASE WHEN row_number() OVER (ORDER BY frac DESC, n_c DESC, cls) <= (SELECT extra FROM lft)
                              THEN 1 ELSE 0 END AS quota FROM q0),
r AS (SELECT event_id, target_high_impact,
             row_number() OVER (PARTITION BY target_high_impact ORDER BY md5('42:' || event_id), event_id) AS rn FROM tr),
split AS (SELECT r.event_id, r.target_high_impact, r.rn <= q.quota AS in_test FROM r JOIN q ON q.cls = r.target_high_impact),
train AS (SELECT tr.* FROM tr JOIN split USING (event_id) WHERE NOT split.in_test),
modes AS (
  SELECT 'industry' AS feature, (SELECT v FROM (SELECT industry AS v, count(*) AS n FROM train WHERE industry IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1) AS text_value
  UNION ALL
  SELECT 'breach_type', (SELECT v FROM (SELECT breach_type AS v, count(*) AS n FROM train WHERE breach_type IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1)
  UNION ALL
  SELECT 'ransomware_flag', (SELECT v FROM (SELECT CAST(ransomware_flag AS VARCHAR) AS v, count(*) AS n FROM train WHERE ransomware_flag IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1)),
medians AS (
  SELECT 'kev_added_30d' AS feature, CAST(median(kev_added_30d) AS DOUBLE) AS numeric_value FROM train
  UNION ALL SELECT 'kev_added_90d', CAST(median(kev_added_90d) AS DOUBLE) FROM train
  UNION ALL SELECT 'avg_cvss_recent', CAST(median(avg_cvss_recent) AS DOUBLE) FROM train),
fills AS (
  SELECT max(text_value) FILTER (WHERE feature = 'industry') AS m_industry,
         max(text_value) FILTER (WHERE feature = 'breach_type') AS m_breach_type,
         max(text_value) FILTER (WHERE feature = 'ransomware_flag') AS m_flag
  FROM modes),
vocab AS (
  SELECT 1 AS block, industry AS v FROM train WHERE industry IS NOT NULL
  UNION SELECT 2, breach_type FROM train WHERE breach_type IS NOT NULL
  UNION SELECT 3, CAST(ransomware_flag AS VARCHAR) FROM train WHERE ransomware_flag IS NOT NULL),
slots AS (SELECT block, v, row_number() OVER (ORDER BY block, v) AS slot FROM vocab),
nums AS (SELECT feature, numeric_value, CASE feature WHEN 'kev_added_30d' THEN 1 WHEN 'kev_added_90d' THEN 2 ELSE 3 END AS pos
         FROM medians WHERE numeric_value IS NOT NULL),
filled AS (
  SELECT tr.event_id,
         coalesce(tr.industry, f.m_industry) AS industry, coalesce(tr.breach_type, f.m_breach_type) AS breach_type,
         coalesce(CAST(tr.ransomware_flag AS VARCHAR), f.m_flag) AS flag,
         tr.kev_added_30d, tr.kev_added_90d, tr.avg_cvss_recent
  FROM tr, fills f),
onehot AS (
  SELECT r.event_id, s.slot AS k,
         CASE WHEN (s.block = 1 AND r.industry = s.v) OR (s.block = 2 AND r.breach_type = s.v)
                   OR (s.block = 3 AND r.flag = s.v) THEN 1.0 ELSE 0.0 END AS x
  FROM filled r, slots s),
numeric AS (
  SELECT r.event_id, (SELECT count(*) FROM slots) + n.pos AS k,
         CAST(coalesce(CASE n.feature WHEN 'kev_added_30d' THEN CAST(r.kev_added_30d AS DOUBLE)
                                      WHEN 'kev_added_90d' THEN CAST(r.kev_added_90d AS DOUBLE)
                                      ELSE r.avg_cvss_recent END, n.numeric_value) AS DOUBLE) AS x
  FROM filled r, nums n)
SELECT event_id, list(CAST(x AS DOUBLE) ORDER BY k) AS features
FROM (SELECT * FROM onehot UNION ALL SELECT * FROM numeric)
GROUP BY event_id
