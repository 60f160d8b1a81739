-- needs: fact_orders
-- Revenue and orders for MTD, QTD, YTD, the last 30 days and all time, as of 2018-10-16.
SELECT p.period, CAST(coalesce(sum(f.payment_value), 0) AS DECIMAL(38,2)) AS revenue, count(f.order_id) AS orders
FROM (VALUES ('MTD', DATE '2018-10-01'), ('QTD', DATE '2018-10-01'), ('YTD', DATE '2018-01-01'),
             ('LAST_30_DAYS', DATE '2018-09-17'), ('ALL', NULL)) p(period, start_day)
LEFT JOIN fact_orders f ON p.start_day IS NULL OR f.order_purchase_date BETWEEN p.start_day AND DATE '2018-10-16'
GROUP BY p.period
