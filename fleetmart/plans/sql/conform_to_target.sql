-- The manual feed conformed to a narrower, mixed-case target.
SELECT CD_COMPANY AS cd_company, CD_CONTRACT AS Cd_Contract, TRY_CAST(CAMPAIGN AS INTEGER) AS campaign,
       CAST(NULL AS VARCHAR) AS vin, TRY_CAST(AVG_PRICE_VEHICLE AS DECIMAL(12,2)) AS avg_price_vehicle,
       DATE_SNAPSHOT AS date_snapshot, TRY_CAST(CONTRACT_DURATION AS INTEGER) AS contract_duration
FROM fleet_manual
