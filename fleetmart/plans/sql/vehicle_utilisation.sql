-- Days on lease and idle per subsidiary and month, counted day by day.
WITH leases AS (
    SELECT DISTINCT subsidiaryCode, vehicleCode, contractCode, CAST(contractRealStartDate AS DATE) AS s,
           CAST(contractDateTermination AS DATE) AS e
    FROM contract_master
    WHERE vehicleCode IS NOT NULL AND contractRealStartDate IS NOT NULL
      AND (contractDateTermination IS NULL OR CAST(contractRealStartDate AS DATE) < CAST(contractDateTermination AS DATE))),
vehicles AS (
    SELECT subsidiaryCode, vehicleCode, min(s) AS first_day, min(USED_CAR_SALE_DATE) AS sold
    FROM leases LEFT JOIN used_car_sales ON CD_COMPANY = subsidiaryCode AND CD_CONTRACT = contractCode
    GROUP BY 1, 2),
days AS (SELECT CAST(unnest(generate_series(DATE '2024-12-01', DATE '2025-11-30', INTERVAL 1 DAY)) AS DATE) AS d),
leased AS (
    SELECT DISTINCT subsidiaryCode, vehicleCode, d
    FROM leases JOIN days ON s <= d AND (e IS NULL OR d < e)),
states AS (
    SELECT v.subsidiaryCode, v.vehicleCode, days.d, l.d IS NOT NULL AS is_leased
    FROM vehicles v JOIN days ON v.first_day <= days.d
    LEFT JOIN leased l ON l.subsidiaryCode = v.subsidiaryCode AND l.vehicleCode = v.vehicleCode AND l.d = days.d
    WHERE l.d IS NOT NULL OR v.sold IS NULL OR v.sold > days.d)
SELECT subsidiaryCode, CAST(date_trunc('month', d) AS DATE) AS month, count(DISTINCT vehicleCode) AS vehicles,
       count(*) FILTER (WHERE is_leased) AS leased_days, count(*) FILTER (WHERE NOT is_leased) AS idle_days,
       count(*) FILTER (WHERE is_leased) / count(*) AS utilisation
FROM states GROUP BY 1, 2
