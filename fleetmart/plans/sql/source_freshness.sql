-- Newest fleet report per subsidiary, rated against 2025-11-30.
WITH a AS (SELECT CD_COMPANY AS sub, max(DATE_FROM) AS auto FROM fleet_auto GROUP BY 1),
m AS (SELECT CD_COMPANY AS sub, max(DATE_SNAPSHOT) AS man FROM fleet_manual WHERE CAMPAIGN IS NOT NULL GROUP BY 1),
x AS (SELECT s.subsidiaryCode, a.auto, m.man,
             CASE WHEN a.auto IS NULL THEN m.man WHEN m.man IS NULL THEN a.auto ELSE greatest(a.auto, m.man) END AS newest
      FROM subsidiaries s LEFT JOIN a ON a.sub = s.subsidiaryCode LEFT JOIN m ON m.sub = s.subsidiaryCode)
SELECT subsidiaryCode, newest AS newest_period,
       CASE WHEN newest IS NULL THEN NULL WHEN auto = newest THEN 'FLEET' ELSE 'FLEET_CSV' END AS source,
       CASE WHEN newest IS NULL THEN 'missing' WHEN newest >= DATE '2025-11-30' THEN 'fresh' ELSE 'stale' END AS freshness
FROM x
