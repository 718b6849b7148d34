-- November fleet rows with investment and book value of the newest accounting row.
WITH a AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY subsidiaryCode, contractCode
          ORDER BY cutOffDate DESC NULLS LAST, acquisitionCostAmount DESC NULLS LAST,
                   netBookValueAmount DESC NULLS LAST) AS rn
    FROM lease_accounting) WHERE rn = 1)
SELECT f.CD_COMPANY, f.CD_CONTRACT, a.acquisitionCostAmount AS INVESTMENT_AM_LOC,
       a.netBookValueAmount AS ACT_BOOK_VALUE_LOC
FROM fleet_auto f LEFT JOIN a ON a.subsidiaryCode = f.CD_COMPANY AND a.contractCode = f.CD_CONTRACT
WHERE f.DATE_FROM = DATE '2025-11-30'
