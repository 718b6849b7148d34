-- Master keys held by two or more rows.
SELECT 'contract' AS master, subsidiaryCode, contractCode AS code, count(*) AS copies,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM contract_master d
         WHERE d.subsidiaryCode IS NOT DISTINCT FROM c.subsidiaryCode
           AND d.contractCode IS NOT DISTINCT FROM c.contractCode)) AS distinct_versions
FROM contract_master c GROUP BY subsidiaryCode, contractCode HAVING count(*) >= 2
UNION ALL
SELECT 'vehicle', subsidiaryCode, vehicleCode, count(*),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM vehicle_master d
         WHERE d.subsidiaryCode IS NOT DISTINCT FROM v.subsidiaryCode
           AND d.vehicleCode IS NOT DISTINCT FROM v.vehicleCode))
FROM vehicle_master v GROUP BY subsidiaryCode, vehicleCode HAVING count(*) >= 2
