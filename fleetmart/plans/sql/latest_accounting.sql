-- Newest accounting row per contract.
SELECT subsidiaryCode, contractCode, cutOffDate, acquisitionCostAmount, netBookValueAmount
FROM (
  SELECT *, row_number() OVER (PARTITION BY subsidiaryCode, contractCode
        ORDER BY cutOffDate DESC NULLS LAST, acquisitionCostAmount DESC NULLS LAST,
                 netBookValueAmount DESC NULLS LAST) AS rn
  FROM lease_accounting)
WHERE rn = 1
