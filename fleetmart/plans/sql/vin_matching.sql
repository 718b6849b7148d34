-- Reported vehicle numbers against the vehicle master; every unknown one is compared with all known ones.
WITH reported AS (
    SELECT DISTINCT upper(trim(VIN, ' ')) AS VIN
    FROM (SELECT VIN FROM fleet_auto UNION ALL SELECT VIN FROM fleet_secondary
          UNION ALL SELECT VIN FROM lease_orders UNION ALL SELECT VIN FROM used_car_sales_secondary)
    WHERE trim(VIN, ' ') <> ''),
known AS (
    SELECT DISTINCT upper(trim(vehicleIdentificationNumber, ' ')) AS k FROM vehicle_master
    WHERE trim(vehicleIdentificationNumber, ' ') <> ''),
near AS (
    SELECT VIN, list_sort(list(k)) AS candidates
    FROM reported JOIN known ON length(VIN) = length(k)
     AND CASE WHEN length(VIN) = length(k) THEN hamming(VIN, k) ELSE 0 END = 1
    WHERE VIN NOT IN (SELECT k FROM known) GROUP BY 1)
SELECT r.VIN, CASE WHEN k IS NOT NULL THEN 'known' WHEN candidates IS NOT NULL THEN 'misspelt' ELSE 'unknown' END AS status,
       coalesce(candidates, []) AS candidates
FROM reported r LEFT JOIN known ON k = r.VIN LEFT JOIN near ON near.VIN = r.VIN
