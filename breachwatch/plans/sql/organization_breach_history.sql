SELECT organization, CAST(count(*) AS BIGINT) AS breaches,
       CAST(count(event_date) AS BIGINT) AS dated_breaches, min(event_date) AS first_event,
       max(event_date) AS last_event, CAST(sum(coalesce(records_affected, 0)) AS BIGINT) AS records_total,
       max(records_affected) AS max_records,
       CAST(count(*) FILTER (WHERE contains(lower(breach_type), 'ransom')) AS BIGINT) AS ransomware_breaches
FROM breach_store WHERE organization IS NOT NULL GROUP BY organization
