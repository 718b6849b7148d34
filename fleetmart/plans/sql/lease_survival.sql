-- Kaplan-Meier estimate of how long leases run, per product family.
WITH leases AS (
    SELECT DISTINCT subsidiaryCode, contractCode, productFamilyCode, contractRealStartDate AS s, contractDateTermination AS e
    FROM contract_master WHERE contractRealStartDate <= DATE '2025-12-02'),
lasting AS (
    SELECT productFamilyCode, coalesce(e <= DATE '2025-12-02', false) AS over,
           (CASE WHEN e <= DATE '2025-12-02' THEN e ELSE DATE '2025-12-02' END - s) // 30 AS months
    FROM leases WHERE e IS NULL OR e >= s OR e > DATE '2025-12-02'),
ends AS (SELECT productFamilyCode, months, count(*) AS ended FROM lasting WHERE over GROUP BY 1, 2),
risks AS (
    SELECT e.*, (SELECT count(*) FROM lasting l WHERE l.productFamilyCode IS NOT DISTINCT FROM e.productFamilyCode
                 AND l.months >= e.months) AS at_risk
    FROM ends e)
SELECT productFamilyCode, months, at_risk, ended,
       (SELECT product(1 - b.ended / b.at_risk) FROM risks b
        WHERE b.productFamilyCode IS NOT DISTINCT FROM r.productFamilyCode AND b.months <= r.months) AS survival
FROM risks r
