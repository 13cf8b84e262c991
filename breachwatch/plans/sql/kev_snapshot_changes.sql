WITH e AS (SELECT DISTINCT * FROM kev_entries WHERE cveID IS NOT NULL),
content AS (
  SELECT snapshot_id, cveID,
         list_sort(list(DISTINCT to_json(struct_pack(cveID, vendorProject, product, vulnerabilityName, dateAdded,
                                                     shortDescription, requiredAction, dueDate,
                                                     knownRansomwareCampaignUse, notes, cwes)))) AS c
  FROM e GROUP BY snapshot_id, cveID),
snaps AS (SELECT snapshot_id, min(fetched_at) AS fetched_at FROM kev_entries GROUP BY snapshot_id),
links AS (SELECT snapshot_id, lag(snapshot_id) OVER (ORDER BY fetched_at, snapshot_id) AS prev_id FROM snaps),
agg AS (
  SELECT coalesce(p.snapshot_id, q.snapshot_id) AS snapshot_id, p.cveID AS now_id, q.cveID AS before_id,
         p.c AS now_c, q.c AS before_c
  FROM (SELECT c.* FROM content c JOIN links l USING (snapshot_id) WHERE l.prev_id IS NOT NULL) p
  FULL JOIN (SELECT l.snapshot_id, c.cveID, c.c FROM links l JOIN content c ON c.snapshot_id = l.prev_id) q
    ON p.snapshot_id = q.snapshot_id AND p.cveID = q.cveID)
SELECT l.snapshot_id,
       CAST(count(a.now_id) AS BIGINT) AS entries,
       CAST(count(*) FILTER (WHERE a.now_id IS NOT NULL AND a.before_id IS NULL) AS BIGINT) AS added,
       CAST(count(*) FILTER (WHERE a.now_id IS NULL AND a.before_id IS NOT NULL) AS BIGINT) AS removed,
       CAST(count(*) FILTER (WHERE a.now_id IS NOT NULL AND a.before_id IS NOT NULL AND a.now_c <> a.before_c) AS BIGINT) AS changed,
       CAST(count(*) FILTER (WHERE a.now_id IS NOT NULL AND a.before_id IS NOT NULL AND a.now_c = a.before_c) AS BIGINT) AS unchanged
FROM links l LEFT JOIN agg a USING (snapshot_id)
WHERE l.prev_id IS NOT NULL
GROUP BY l.snapshot_id
