-- Mean recorded mileage per subsidiary, contract and vehicle.
SELECT subsidiaryCode, vehicleDelivery_contractCode, vehicleDelivery_vehicleCode,
       avg(vehicleDelivery_vehicleMileageCurrent) AS ACT_TOTAL_KM
FROM mileage_readings GROUP BY 1, 2, 3
