-- Look-alike Cyrillic and Greek letters map to the Latin letters they imitate; soft hyphen and zero-width characters are removed.
WITH l AS (SELECT 'industry' AS label, industry AS variant FROM breach_store WHERE industry IS NOT NULL
           UNION ALL SELECT 'breach_type', breach_type FROM breach_store WHERE breach_type IS NOT NULL),
v AS (SELECT label, variant, count(*) AS rows FROM l GROUP BY ALL),
k AS (SELECT *, lower(regexp_replace(regexp_replace(translate(variant, 'аеорсухіѕјԁӏАВЕКМНОРСТХІЅЈαονΑΒΕΗΙΚΜΝΟΡΤΧΥΖ­​‌‍⁠﻿', 'aeopcyxisjdlABEKMHOPCTXISJaovABEHIKMNOPTXYZ'),
                                                     '^[\s\x{000B}\x{0085}\p{Z}]+|[\s\x{000B}\x{0085}\p{Z}]+$', '', 'g'), '[\s\x{000B}\x{0085}\p{Z}]+', ' ', 'g')) AS canonical FROM v),
f AS (SELECT label, canonical, count(*) AS variants, sum(rows) AS family_rows FROM k GROUP BY ALL HAVING count(*) >= 2)
SELECT k.label, k.canonical, k.variant, CAST(k.rows AS BIGINT) AS rows, CAST(f.variants AS BIGINT) AS variants,
       CAST(f.family_rows AS BIGINT) AS family_rows
FROM k JOIN f USING (label, canonical)
