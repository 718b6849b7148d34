-- Each subsidiary's newest automated period with hub and country.
WITH f AS (SELECT * FROM fleet_auto WHERE CD_COMPANY IS NOT NULL AND DATE_FROM IS NOT NULL),
top AS (SELECT CD_COMPANY, max(DATE_FROM) AS p FROM f GROUP BY 1)
SELECT f.CD_COMPANY, f.CD_CONTRACT, f.KEY_CONTRACT, f.DATE_FROM, s.HUBCODE AS HUB_NAME,
       s.ISO_COUNTRY_CODE AS COUNTRY_CODE_ISO, f.AVG_PRICE_VEHICLE
FROM f JOIN top ON top.CD_COMPANY = f.CD_COMPANY AND top.p = f.DATE_FROM
LEFT JOIN subsidiaries s ON s.subsidiaryCode = f.CD_COMPANY
