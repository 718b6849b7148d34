-- Sale volumes, proceeds and results per subsidiary, channel and month.
SELECT CD_COMPANY, SALE_CHANNEL, MONTH_REPORTED_TO_PALBS, count(*) AS cars_sold,
       sum(USED_CAR_SALE_AMOUNT) AS sale_amount, sum(UCS_RESULT) AS result,
       avg(STOCK_DAYS) AS mean_stock_days
FROM (SELECT DISTINCT * FROM used_car_sales)
WHERE CAR_SOLD_Y_N = 'Y' AND USED_CAR_SALE_DATE IS NOT NULL
GROUP BY 1, 2, 3
