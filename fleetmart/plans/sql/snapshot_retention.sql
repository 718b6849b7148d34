-- Retained fleet snapshots: the newest three periods, labelled with their age.
SELECT CD_COMPANY, CD_CONTRACT, KEY_CONTRACT, DATE_FROM,
       CAST(CASE DATE_FROM WHEN DATE '2025-11-30' THEN 0 WHEN DATE '2025-10-31' THEN 1 ELSE 2 END AS INTEGER) AS snapshot_age,
       AVG_PRICE_VEHICLE
FROM fleet_auto WHERE DATE_FROM IN (DATE '2025-09-30', DATE '2025-10-31', DATE '2025-11-30')
