-- needs: fact_orders
-- Order payments against an expected mean of 160 and deviation of 220.
WITH s AS (SELECT count(payment_value) AS n, avg(payment_value::DOUBLE) AS m, stddev_samp(payment_value::DOUBLE) AS sd FROM fact_orders)
SELECT n AS non_null_count, m AS observed_mean, sd AS observed_stddev, abs(m - 160) / 220 AS mean_shift, sd / 220 AS stddev_ratio,
    coalesce(abs(m - 160) / 220 > 2, false) OR coalesce(sd / 220 > 3, false) OR n < 100 AS failed
FROM s
