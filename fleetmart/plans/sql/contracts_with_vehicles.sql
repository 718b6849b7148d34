-- Master contracts paired with vehicle-master rows, unknown vehicles kept.
SELECT c.subsidiaryCode, c.contractCode, c.vehicleCode, c.contractDateTermination,
       v.vehicleIdentificationNumber, v.vehCharJatoCode
FROM contract_master c
LEFT JOIN vehicle_master v ON c.subsidiaryCode = v.subsidiaryCode AND c.vehicleCode = v.vehicleCode
