WITH dates AS (SELECT DISTINCT organization, event_date FROM breach_store
               WHERE organization IS NOT NULL AND event_date <= DATE '2026-12-15'),
spells AS (SELECT CASE WHEN event_date = min(event_date) OVER (PARTITION BY organization) THEN 'first' ELSE 'repeat' END AS victim,
                  lead(event_date) OVER (PARTITION BY organization ORDER BY event_date) AS next, event_date FROM dates),
lengths AS (SELECT victim, coalesce(next, DATE '2026-12-15') - event_date AS days, next IS NOT NULL AS ended FROM spells),
ends AS (SELECT victim, days, count(*) AS repeats FROM lengths WHERE ended GROUP BY victim, days),
risk AS (SELECT e.victim, CAST(e.days AS INTEGER) AS days,
                (SELECT count(*) FROM lengths l WHERE l.victim = e.victim AND l.days >= e.days) AS at_risk, e.repeats FROM ends e)
SELECT *, 1 - product(1 - repeats / at_risk) OVER (PARTITION BY victim ORDER BY days) AS repeat_chance FROM risk
