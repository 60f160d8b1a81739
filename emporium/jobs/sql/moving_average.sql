-- needs: fact_orders
-- Trailing 7- and 30-day mean daily revenue over days with orders, 2016-09-01 to 2018-10-31.
WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2016-09-01', DATE '2018-11-01', INTERVAL 1 DAY) t(d)),
daily AS (SELECT order_purchase_date AS day, sum(payment_value)::DOUBLE AS revenue FROM fact_orders WHERE order_purchase_date IS NOT NULL GROUP BY 1)
SELECT days.day,
    (SELECT avg(revenue) FROM daily WHERE daily.day BETWEEN days.day - 6 AND days.day) AS revenue_ma_7,
    (SELECT avg(revenue) FROM daily WHERE daily.day BETWEEN days.day - 29 AND days.day) AS revenue_ma_30
FROM days
