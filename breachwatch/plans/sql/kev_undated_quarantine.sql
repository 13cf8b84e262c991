SELECT DISTINCT snapshot_id, entry_no, cveID, dateAdded,
       CASE WHEN (cveID IS NULL OR regexp_replace(cveID, '^[\s\x{000B}\x{0085}\p{Z}]+|[\s\x{000B}\x{0085}\p{Z}]+$', '', 'g') = '') THEN 'no_id' ELSE 'bad_date' END AS reason
FROM kev_entries WHERE (cveID IS NULL OR regexp_replace(cveID, '^[\s\x{000B}\x{0085}\p{Z}]+|[\s\x{000B}\x{0085}\p{Z}]+$', '', 'g') = '') OR (CASE WHEN regexp_matches(regexp_replace(dateAdded, '^[\s\x{000B}\x{0085}\p{Z}]+|[\s\x{000B}\x{0085}\p{Z}]+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}$') THEN CAST(try_strptime(regexp_replace(dateAdded, '^[\s\x{000B}\x{0085}\p{Z}]+|[\s\x{000B}\x{0085}\p{Z}]+$', '', 'g'), '%m/%d/%Y') AS DATE) WHEN regexp_matches(regexp_replace(dateAdded, '^[\s\x{000B}\x{0085}\p{Z}]+|[\s\x{000B}\x{0085}\p{Z}]+$', '', 'g'), '^\d{4}-\d{2}-\d{2}([T ].*)?$') THEN CAST(try_strptime(substr(regexp_replace(dateAdded, '^[\s\x{000B}\x{0085}\p{Z}]+|[\s\x{000B}\x{0085}\p{Z}]+$', '', 'g'), 1, 10), '%Y-%m-%d') AS DATE) END) IS NULL
