WITH d AS (SELECT DISTINCT cve_id, attempt, status, body FROM nvd_responses WHERE status < 400),
r AS (SELECT CASE WHEN body IS NULL THEN 'null_body'
                  WHEN regexp_replace(body, '[\s\x{000B}\x{0085}\p{Z}]', '', 'g') = '' THEN 'empty_body'
                  WHEN NOT json_valid(body) THEN 'malformed'
                  WHEN json_type(TRY_CAST(body AS JSON)) <> 'OBJECT' OR len(json_keys(TRY_CAST(body AS JSON))) = 0 THEN 'empty_object'
                  WHEN coalesce(json_array_length(TRY_CAST(body AS JSON)->'vulnerabilities'), 0) = 0 THEN 'no_vulnerabilities' END AS reason
      FROM d)
SELECT reason, CAST(count(*) AS BIGINT) AS responses FROM r WHERE reason IS NOT NULL GROUP BY reason
