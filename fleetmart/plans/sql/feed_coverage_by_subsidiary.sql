-- Feed row counts and primary source per subsidiary.
SELECT s.subsidiaryCode,
  (SELECT count(*) FROM fleet_auto f WHERE f.CD_COMPANY = s.subsidiaryCode AND f.DATE_FROM = DATE '2025-11-30') AS fleet_rows,
  (SELECT count(*) FROM fleet_manual m WHERE m.CD_COMPANY = s.subsidiaryCode) AS manual_rows,
  (SELECT count(*) FROM lease_orders o WHERE o.CD_COMPANY = s.subsidiaryCode) AS order_rows,
  (SELECT count(*) FROM used_car_sales u WHERE u.CD_COMPANY = s.subsidiaryCode) AS sale_rows,
  (SELECT count(*) FROM contract_master c WHERE c.subsidiaryCode = s.subsidiaryCode) AS master_rows,
  CASE WHEN (SELECT count(*) FROM fleet_auto f WHERE f.CD_COMPANY = s.subsidiaryCode AND f.DATE_FROM = DATE '2025-11-30') > 0 THEN 'FLEET'
       WHEN EXISTS (SELECT 1 FROM fleet_manual m WHERE m.CD_COMPANY = s.subsidiaryCode AND m.CAMPAIGN IS NOT NULL) THEN 'FLEET_CSV'
       WHEN (SELECT count(*) FROM contract_master c WHERE c.subsidiaryCode = s.subsidiaryCode) > 0 THEN 'STOCK'
       ELSE 'NONE' END AS primary_source
FROM subsidiaries s
