-- November fleet rows with battery averages via the vehicle's model code.
WITH b AS (
  SELECT dataHeader_subsidiaryCode AS s, jatocode AS j,
         avg(vehiclebatterycapacity) AS cap, avg(vehicleelectricrange) AS rng
  FROM battery_specs WHERE dataHeader_current GROUP BY 1, 2)
SELECT f.CD_COMPANY, f.CD_CONTRACT, b.cap AS BATTERY_CAPACITY_NOMINAL, b.rng AS BATTERY_RANGE
FROM fleet_auto f
LEFT JOIN contract_master c ON c.subsidiaryCode = f.CD_COMPANY AND c.contractCode = f.CD_CONTRACT
LEFT JOIN vehicle_master v ON v.subsidiaryCode = f.CD_COMPANY AND v.vehicleCode = c.vehicleCode
LEFT JOIN b ON b.s = f.CD_COMPANY AND b.j = v.vehCharJatoCode
WHERE f.DATE_FROM = DATE '2025-11-30'
