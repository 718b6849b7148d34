-- Feed book value against the newest accounting book value.
WITH f AS (SELECT DISTINCT * FROM fleet_auto WHERE DATE_FROM = DATE '2025-11-30'),
a AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY subsidiaryCode, contractCode
          ORDER BY cutOffDate DESC NULLS LAST, acquisitionCostAmount DESC NULLS LAST,
                   netBookValueAmount DESC NULLS LAST) AS rn
    FROM lease_accounting) WHERE rn = 1)
SELECT f.CD_COMPANY, f.CD_CONTRACT, f.NETBOOKVALUEAMOUNT AS feed_nbv, a.netBookValueAmount AS accounting_nbv,
       f.NETBOOKVALUEAMOUNT - a.netBookValueAmount AS difference,
       abs(f.NETBOOKVALUEAMOUNT - a.netBookValueAmount) > 0.01 * abs(a.netBookValueAmount) AS mismatch
FROM f JOIN a ON a.subsidiaryCode = f.CD_COMPANY AND a.contractCode = f.CD_CONTRACT
WHERE f.NETBOOKVALUEAMOUNT IS NOT NULL AND a.netBookValueAmount IS NOT NULL
