WITH d AS (SELECT DISTINCT cve_id, attempt, status, body FROM nvd_responses),
last AS (SELECT cve_id, attempt, status, body, CASE WHEN status IS NULL OR status IN (429, 500, 502, 503, 504) THEN CASE WHEN attempt >= 5 THEN 'failed' ELSE 'retry' END
            WHEN status >= 400 THEN 'skip'
            WHEN coalesce(json_valid(body) AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT' AND len(json_keys(TRY_CAST(body AS JSON))) >= 1, false) THEN 'ok'
            ELSE 'skip' END AS outcome,
                count(*) OVER (PARTITION BY cve_id) AS attempts
         FROM d QUALIFY row_number() OVER (PARTITION BY cve_id ORDER BY attempt DESC) = 1),
wl AS (SELECT cve_id, CAST(row_number() OVER (ORDER BY cve_id) AS INTEGER) AS rank FROM (SELECT DISTINCT cve_id FROM kev_store) QUALIFY rank <= 2000)
SELECT wl.cve_id, coalesce(last.outcome, 'missing') AS reason, CAST(last.attempt AS INTEGER) AS last_attempt
FROM wl LEFT JOIN last USING (cve_id)
WHERE last.outcome IS NULL OR last.outcome IN ('retry', 'failed')
