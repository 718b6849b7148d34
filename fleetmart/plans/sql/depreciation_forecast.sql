-- Expected depreciation of running contracts in euro, month by month.
WITH amounts AS (
    SELECT subsidiaryCode, contractCode, monthlyDepreciationAmount AS amount
    FROM lease_depreciation
    QUALIFY row_number() OVER (PARTITION BY subsidiaryCode, contractCode
                               ORDER BY cutOffDate DESC NULLS LAST, monthlyDepreciationAmount DESC NULLS LAST) = 1),
running AS (
    SELECT subsidiaryCode, contractCode, max(contractDateForecastTermination) AS e
    FROM contract_master GROUP BY 1, 2
    HAVING max(contractDateTermination) IS NULL AND max(contractDateForecastTermination) IS NOT NULL),
rates AS (
    SELECT CURRENCYCODE, max(AVGRATE) AS rate
    FROM (SELECT *, max(VALIDITYDATE) OVER (PARTITION BY CURRENCYCODE) AS newest FROM fx_rates)
    WHERE VALIDITYDATE = newest GROUP BY 1),
months AS (SELECT CAST(unnest(generate_series(DATE '2025-12-01', DATE '2026-11-01', INTERVAL 1 MONTH)) AS DATE) AS month)
SELECT a.subsidiaryCode, month, count(*) AS contracts, sum(amount / coalesce(nullif(rate, 0), 1)) AS depreciation_eur
FROM amounts a JOIN running r ON a.subsidiaryCode = r.subsidiaryCode AND a.contractCode = r.contractCode
JOIN months ON month <= date_trunc('month', r.e)
LEFT JOIN subsidiaries s ON s.subsidiaryCode = a.subsidiaryCode
LEFT JOIN rates ON rates.CURRENCYCODE = s.CURRENCYCODE
WHERE amount IS NOT NULL
GROUP BY 1, 2
