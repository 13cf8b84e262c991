WITH hl AS (SELECT export_id, list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
                      lambda c: CASE WHEN length(c) >= 2 AND starts_with(c, '"') AND ends_with(c, '"')
                                THEN replace(substr(c, 2, length(c) - 2), '""', '"') ELSE c END) AS cells FROM portal_lines WHERE line_no = 0),
h AS (SELECT export_id, unnest(cells) AS header, generate_subscripts(cells, 1) - 1 AS pos FROM hl),
roles AS (SELECT * FROM (VALUES
    ('date', 1, 'breach submission date', true), ('date', 2, 'submission date', true), ('date', 3, 'date', true),
    ('name', 1, 'name of covered entity', true), ('name', 2, 'covered entity', true),
    ('state', 1, 'state', false),
    ('affected', 1, 'individuals affected', true), ('affected', 2, 'affected', true),
    ('breach_type', 1, 'type of breach', true), ('breach_type', 2, 'breach type', true),
    ('location', 1, 'location of breached information', false), ('location', 2, 'location', false))
  AS t(role, pri, needle, required)),
best AS (SELECT h.export_id, r.role, h.header, h.pos FROM h JOIN roles r ON contains(lower(h.header), r.needle)
         QUALIFY row_number() OVER (PARTITION BY h.export_id, r.role ORDER BY r.pri, h.pos) = 1),
grid AS (SELECT DISTINCT e.export_id, r.role, r.required FROM hl e, roles r),
hr AS (SELECT g.export_id, g.role, b.header, CAST(b.pos AS INTEGER) AS position, g.required,
              bool_and(b.header IS NOT NULL OR NOT g.required) OVER (PARTITION BY g.export_id) AS usable
       FROM grid g LEFT JOIN best b USING (export_id, role))
SELECT * FROM hr
