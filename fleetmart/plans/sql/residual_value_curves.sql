-- The best curve that never rises, by its minimum-maximum formula: at each age, the least (over all earlier starts)
-- of the greatest (over all later ends) mean between start and end.
WITH sold AS (
    SELECT DISTINCT * EXCLUDE (DATE_REFRESH) FROM used_car_sales
    WHERE CAR_SOLD_Y_N = 'Y' AND AGE_VEHICLE IS NOT NULL AND USED_CAR_SALE_AMOUNT IS NOT NULL AND AVG_PRICE_VEHICLE > 0),
ages AS (
    SELECT DESC_MAKE, DESC_FUELTYPE, AGE_VEHICLE, count(*) AS cars, sum(USED_CAR_SALE_AMOUNT / AVG_PRICE_VEHICLE) AS total
    FROM sold GROUP BY ALL),
sums AS (
    SELECT *, sum(cars) OVER w AS n, sum(total) OVER w AS t
    FROM ages WINDOW w AS (PARTITION BY DESC_MAKE, DESC_FUELTYPE ORDER BY AGE_VEHICLE)),
means AS (
    SELECT a.DESC_MAKE, a.DESC_FUELTYPE, a.AGE_VEHICLE AS first, b.AGE_VEHICLE AS last,
           (b.t - a.t + a.total) / (b.n - a.n + a.cars) AS mean
    FROM sums a JOIN sums b ON a.DESC_MAKE IS NOT DISTINCT FROM b.DESC_MAKE
        AND a.DESC_FUELTYPE IS NOT DISTINCT FROM b.DESC_FUELTYPE AND a.AGE_VEHICLE <= b.AGE_VEHICLE),
greatest_means AS (
    SELECT DESC_MAKE, DESC_FUELTYPE, first, last AS age,
           max(mean) OVER (PARTITION BY DESC_MAKE, DESC_FUELTYPE, first ORDER BY last DESC) AS mean
    FROM means)
SELECT a.DESC_MAKE, a.DESC_FUELTYPE, AGE_VEHICLE, any_value(cars) AS cars, any_value(total / cars) AS mean_ratio,
       min(mean) AS residual_value
FROM ages a JOIN greatest_means g ON a.DESC_MAKE IS NOT DISTINCT FROM g.DESC_MAKE
    AND a.DESC_FUELTYPE IS NOT DISTINCT FROM g.DESC_FUELTYPE AND age = AGE_VEHICLE
GROUP BY 1, 2, 3
