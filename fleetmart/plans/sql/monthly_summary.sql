-- Monthly fleet figures per subsidiary and period.
SELECT CD_COMPANY, DATE_FROM, count(DISTINCT CD_CONTRACT) AS contracts,
       count(DISTINCT CD_CONTRACT) FILTER (WHERE FUNDED_FLEET = 'Y') AS funded_contracts,
       count(DISTINCT CD_CONTRACT) FILTER (WHERE ISOVERDUE = 'Y') AS overdue_contracts,
       CAST(sum(CONTRACTUAL_KM) AS BIGINT) AS total_contractual_km,
       sum(AVG_PRICE_VEHICLE) AS total_vehicle_price, avg(CO2_EMISSIONS) AS mean_co2
FROM (SELECT DISTINCT * FROM fleet_auto WHERE DATE_FROM IS NOT NULL)
GROUP BY 1, 2
