-- Newest depreciation row per contract.
SELECT subsidiaryCode, contractCode, cutOffDate, monthlyDepreciationAmount
FROM (
  SELECT *, row_number() OVER (PARTITION BY subsidiaryCode, contractCode
        ORDER BY cutOffDate DESC NULLS LAST, monthlyDepreciationAmount DESC NULLS LAST) AS rn
  FROM lease_depreciation)
WHERE rn = 1
