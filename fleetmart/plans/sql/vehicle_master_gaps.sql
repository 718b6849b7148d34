-- November fleet rows the masters cannot enrich, per subsidiary.
SELECT f.CD_COMPANY, count(*) AS rows,
  count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM contract_master c
      WHERE c.subsidiaryCode = f.CD_COMPANY AND c.contractCode = f.CD_CONTRACT)) AS no_contract,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM contract_master c
      WHERE c.subsidiaryCode = f.CD_COMPANY AND c.contractCode = f.CD_CONTRACT)
    AND NOT EXISTS (SELECT 1 FROM contract_master c JOIN vehicle_master v
      ON v.subsidiaryCode = c.subsidiaryCode AND v.vehicleCode = c.vehicleCode
      WHERE c.subsidiaryCode = f.CD_COMPANY AND c.contractCode = f.CD_CONTRACT)) AS no_vehicle
FROM fleet_auto f WHERE f.DATE_FROM = DATE '2025-11-30'
GROUP BY f.CD_COMPANY
