-- Running master contracts with their vehicles.
SELECT 'STOCK' AS SOURCE_TABLE, c.subsidiaryCode || '_' || c.contractCode AS KEY_CONTRACT,
       c.subsidiaryCode AS SUBSIDIARY_CODE, c.contractCode AS CONTRACT_NUMBER,
       c.vehicleCode AS VEHICLECODE, c.insertDate AS SNAPSHOT_PERIOD,
       CASE WHEN c.contractMileageReestimated > 0 THEN c.contractMileageReestimated
            ELSE c.contractMileageInitialyEstimated END AS CONTRACTUAL_KM,
       CASE WHEN c.contractDurationReestimated > 0 THEN c.contractDurationReestimated
            ELSE c.contractDurationInitialyEstimated END AS CONTRACT_DURATION,
       CAST(CASE WHEN c.contractDurationReestimated > 0 THEN c.contractDurationReestimated
            ELSE c.contractDurationInitialyEstimated END AS DOUBLE) / 30 AS EST_TOTAL_DURATION,
       c.contractMileageStart + CASE WHEN c.contractMileageReestimated > 0 THEN c.contractMileageReestimated
            ELSE c.contractMileageInitialyEstimated END AS EST_TOTAL_KM,
       'MASKED' AS CUSTOMER_NAME, CAST(c.contractIsBuyBack AS VARCHAR) AS BUY_BACK_AGREEMENT_FLAG,
       v.vehicleIdentificationNumber AS VIN, v.vehPriceWoOLWoVATAmount AS PRICE_VEHICLE_AM_LOC,
       v.vehPriceWOLCurrency AS CD_CURRENCY
FROM contract_master c
LEFT JOIN vehicle_master v ON c.subsidiaryCode = v.subsidiaryCode AND c.vehicleCode = v.vehicleCode
WHERE c.contractDateTermination IS NULL
