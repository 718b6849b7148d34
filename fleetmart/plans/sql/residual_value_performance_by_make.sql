-- Sale price against residual value per make.
WITH s AS (SELECT *, USED_CAR_SALE_AMOUNT IS NOT NULL AND RV_BASE_AMOUNT > 0 AS rated
           FROM (SELECT DISTINCT * FROM used_car_sales) WHERE CAR_SOLD_Y_N = 'Y')
SELECT DESC_MAKE, count(*) AS cars_sold, count(*) FILTER (WHERE rated) AS rated,
       avg(USED_CAR_SALE_AMOUNT / RV_BASE_AMOUNT) FILTER (WHERE rated) AS mean_sale_to_rv,
       avg(CASE WHEN USED_CAR_SALE_AMOUNT / RV_BASE_AMOUNT < 1 THEN 1.0 ELSE 0.0 END) FILTER (WHERE rated) AS share_below_rv
FROM s GROUP BY DESC_MAKE
