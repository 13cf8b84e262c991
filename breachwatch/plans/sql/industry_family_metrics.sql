-- Look-alike Cyrillic and Greek letters map to the Latin letters they imitate; soft hyphen and zero-width characters are removed.
WITH sb AS (
  SELECT event_id, event_date, lower(regexp_replace(regexp_replace(translate(coalesce(industry, 'unknown'), 'аеорсухіѕјԁӏАВЕКМНОРСТХІЅЈαονΑΒΕΗΙΚΜΝΟΡΤΧΥΖ­​‌‍⁠﻿', 'aeopcyxisjdlABEKMHOPCTXISJaovABEHIKMNOPTXYZ'), '^[\s\x{000B}\x{0085}\p{Z}]+|[\s\x{000B}\x{0085}\p{Z}]+$', '', 'g'), '[\s\x{000B}\x{0085}\p{Z}]+', ' ', 'g')) AS industry_family,
         coalesce(breach_type, 'unknown') AS breach_type, records_affected, location,
         coalesce(contains(lower(breach_type), 'ransom'), false) AS ransomware_flag,
         coalesce(records_affected, 0) >= 1000000 AS mega_breach, source_url
  FROM breach_store WHERE event_date IS NOT NULL),
m AS (
  SELECT CAST(date_trunc('month', event_date) AS DATE) AS period_start, industry_family,
         CAST(count(*) AS BIGINT) AS breach_count,
         CAST(count(*) FILTER (WHERE ransomware_flag) AS BIGINT) AS ransomware_count,
         CAST(count(*) FILTER (WHERE ransomware_flag) AS DOUBLE) / count(*) AS ransomware_share,
         CAST(round(median(records_affected)) AS BIGINT) AS median_records,
         avg(CASE WHEN mega_breach THEN 1.0 ELSE 0.0 END) AS mega_breach_rate
  FROM sb GROUP BY 1, 2)
SELECT * FROM m
