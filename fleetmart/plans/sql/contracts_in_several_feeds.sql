-- Keys reported by two or more feeds.
WITH k AS (
  SELECT DISTINCT KEY_CONTRACT, 'FLEET' AS source FROM fleet_auto WHERE KEY_CONTRACT IS NOT NULL
  UNION SELECT DISTINCT CD_COMPANY || '_' || CD_CONTRACT, 'FLEET_CSV' FROM fleet_manual
        WHERE CD_COMPANY || '_' || CD_CONTRACT IS NOT NULL
  UNION SELECT DISTINCT KEY_CONTRACT, 'ORDER' FROM lease_orders WHERE KEY_CONTRACT IS NOT NULL
  UNION SELECT DISTINCT KEY_CONTRACT, 'UCS_AGG' FROM used_car_sales WHERE KEY_CONTRACT IS NOT NULL)
SELECT KEY_CONTRACT, CAST(count(*) AS INTEGER) AS source_count, list_sort(list(source)) AS sources
FROM k GROUP BY KEY_CONTRACT HAVING count(*) >= 2
