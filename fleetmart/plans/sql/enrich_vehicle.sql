-- November fleet rows with vehicle-master characteristics via the contract's vehicle code.
SELECT f.CD_COMPANY, f.CD_CONTRACT, c.vehicleCode AS VEHICLECODE,
       v.vehCharModelVersion AS MODEL_VERSION, v.vehCharModelYear AS MODEL_YEAR,
       v.vehCharWeightNet AS TARE_WEIGHT, v.vehCharWeightMax AS GROSS_WEIGHT,
       v.vehCharConsumption AS FUEL_CONSUMPTION, v.vehCharPowerKW AS ELECTRICITY_CONSUMPTION,
       v.vehCharGearNb AS GEARS_NUMBER, coalesce(f.VIN, v.vehicleIdentificationNumber) AS VIN
FROM fleet_auto f
LEFT JOIN contract_master c ON c.subsidiaryCode = f.CD_COMPANY AND c.contractCode = f.CD_CONTRACT
LEFT JOIN vehicle_master v ON v.subsidiaryCode = f.CD_COMPANY AND v.vehicleCode = c.vehicleCode
WHERE f.DATE_FROM = DATE '2025-11-30'
