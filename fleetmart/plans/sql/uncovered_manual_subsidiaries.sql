-- Manual-file subsidiaries with no November automated row.
SELECT CD_COMPANY, count(*) AS manual_rows FROM fleet_manual
WHERE CD_COMPANY IS NOT NULL AND CD_COMPANY NOT IN (
  SELECT CD_COMPANY FROM fleet_auto WHERE DATE_FROM = DATE '2025-11-30' AND CD_COMPANY IS NOT NULL)
GROUP BY CD_COMPANY
