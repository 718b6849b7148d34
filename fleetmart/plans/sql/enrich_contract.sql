-- November fleet rows with contract-master facts.
SELECT f.CD_COMPANY, f.CD_CONTRACT, c.vehicleCode AS VEHICLECODE,
       c.contractDateTermination AS ACT_RETURN_DATE,
       c.contractDurationExtension AS EARLY_OVERDUE_DAYS_ACTUAL,
       c.contractMileageInitialyEstimated AS CONTRACTUAL_KM_INITIAL,
       c.contractMileageReestimated AS CONTRACTUAL_KM_UPDATED,
       c.contractDurationInitialyEstimated AS CONTRACT_DURATION_INITIAL,
       c.contractDurationReestimated AS CONTRACT_DURATION_UPDATED,
       CAST(c.contractDurationInitialyEstimated AS DOUBLE) / 30 AS INIT_DURATION,
       CAST(DATE '2025-12-02' - c.contractDateTermination AS BIGINT) AS ACT_TOTAL_DURATION_AT_RETURN
FROM fleet_auto f
LEFT JOIN contract_master c ON c.subsidiaryCode = f.CD_COMPANY AND c.contractCode = f.CD_CONTRACT
WHERE f.DATE_FROM = DATE '2025-11-30'
