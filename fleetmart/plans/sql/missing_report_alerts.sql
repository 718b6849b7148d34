WITH owed AS (
  SELECT DISTINCT subsidiaryCode, period, period + 10 AS deadline
  FROM subsidiaries, (VALUES (DATE '2025-08-31'), (DATE '2025-09-30'), (DATE '2025-10-31'), (DATE '2025-11-30')) p(period)
)
SELECT subsidiaryCode, period, CAST(deadline AS DATE) AS deadline
FROM owed
WHERE NOT EXISTS (SELECT 1 FROM fleet_auto f WHERE f.CD_COMPANY = owed.subsidiaryCode AND f.DATE_FROM = owed.period
                  AND CAST(f.DATE_INS AS DATE) <= owed.deadline)
  AND NOT EXISTS (SELECT 1 FROM fleet_manual m WHERE m.CD_COMPANY = owed.subsidiaryCode AND m.DATE_SNAPSHOT = owed.period
                  AND m.CAMPAIGN IS NOT NULL AND m.DATE_REFRESH <= owed.deadline)
