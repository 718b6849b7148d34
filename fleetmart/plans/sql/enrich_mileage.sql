-- November fleet rows with mean mileage via the contract's vehicle code.
WITH m AS (
  SELECT subsidiaryCode AS s, vehicleDelivery_contractCode AS c, vehicleDelivery_vehicleCode AS v,
         avg(vehicleDelivery_vehicleMileageCurrent) AS km
  FROM mileage_readings GROUP BY 1, 2, 3)
SELECT f.CD_COMPANY, f.CD_CONTRACT, c.vehicleCode AS VEHICLECODE, m.km AS ACT_TOTAL_KM
FROM fleet_auto f
LEFT JOIN contract_master c ON c.subsidiaryCode = f.CD_COMPANY AND c.contractCode = f.CD_CONTRACT
LEFT JOIN m ON m.s = f.CD_COMPANY AND m.c = f.CD_CONTRACT AND m.v = c.vehicleCode
WHERE f.DATE_FROM = DATE '2025-11-30'
