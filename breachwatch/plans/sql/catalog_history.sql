WITH snaps AS (
  SELECT snapshot_id, fetched_at, row_number() OVER w AS seq, lead(fetched_at) OVER w AS next_at
  FROM (SELECT snapshot_id, min(fetched_at) AS fetched_at FROM kev_entries GROUP BY snapshot_id)
  WINDOW w AS (ORDER BY fetched_at, snapshot_id)),
entries AS (
  SELECT e.*, s.seq, to_json(struct_pack(vendorProject, product, vulnerabilityName, dateAdded, shortDescription,
                                         requiredAction, dueDate, knownRansomwareCampaignUse, notes, cwes)) AS content
  FROM (SELECT DISTINCT * FROM kev_entries WHERE regexp_matches(cveID, '\S')) e JOIN snaps s USING (snapshot_id)
  QUALIFY row_number() OVER (PARTITION BY cveID, snapshot_id ORDER BY entry_no DESC) = 1),
-- Within a run of equal content, the place in time and the number of the entry grow together.
runs AS (
  SELECT *, seq - row_number() OVER (PARTITION BY cveID, content ORDER BY seq) AS run FROM entries),
ends AS (
  SELECT cveID, min(seq) AS first_seq, max(seq) AS last_seq, any_value(dateAdded) AS added, any_value(dueDate) AS due,
         any_value(knownRansomwareCampaignUse) AS ransomware
  FROM runs GROUP BY cveID, content, run)
SELECT cveID, CAST(row_number() OVER (PARTITION BY cveID ORDER BY first_seq) AS INTEGER) AS version,
       f.snapshot_id AS first_snapshot, l.snapshot_id AS last_snapshot, f.fetched_at AS valid_from, l.next_at AS valid_to,
       added AS "dateAdded", due AS "dueDate", ransomware AS "knownRansomwareCampaignUse"
FROM ends JOIN snaps f ON f.seq = first_seq JOIN snaps l ON l.seq = last_seq
