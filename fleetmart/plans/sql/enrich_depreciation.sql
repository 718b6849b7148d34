-- November fleet rows with their contract's newest monthly depreciation.
WITH newest AS (
SELECT subsidiaryCode, contractCode, cutOffDate, monthlyDepreciationAmount
FROM (
  SELECT *, row_number() OVER (PARTITION BY subsidiaryCode, contractCode
        ORDER BY cutOffDate DESC NULLS LAST, monthlyDepreciationAmount DESC NULLS LAST) AS rn
  FROM lease_depreciation)
WHERE rn = 1)
SELECT f.CD_COMPANY, f.CD_CONTRACT, n.monthlyDepreciationAmount AS MONTHLY_DEPRECIATION_AM_LOC
FROM fleet_auto f
LEFT JOIN newest n ON n.subsidiaryCode = f.CD_COMPANY AND n.contractCode = f.CD_CONTRACT
WHERE f.DATE_FROM = DATE '2025-11-30'
