-- November fleet rows with subsidiary-dimension attributes.
SELECT f.CD_COMPANY, f.CD_CONTRACT, s.HUBCODE AS HUB_NAME, s.BOSSYSTEM AS BACK_OFFICE_SYSTEM,
       s.COUNTRYCODE AS COUNTRY_CODE, s.ISO_COUNTRY_CODE AS COUNTRY_CODE_ISO,
       coalesce(f.DESC_COMPANY, upper(s.COMPANYNAME)) AS SUBSIDIARY_NAME
FROM fleet_auto f LEFT JOIN subsidiaries s ON s.subsidiaryCode = f.CD_COMPANY
WHERE f.DATE_FROM = DATE '2025-11-30'
