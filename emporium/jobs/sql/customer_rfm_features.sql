-- needs: fact_orders, dim_customers
-- Per-customer RFM, lifespan, peak-month and regularity features with predicted value, as of 2018-12-31.
WITH o AS (
    SELECT f.order_id, f.customer_id AS customer_key, f.order_purchase_timestamp, f.order_purchase_date, f.payment_value,
           c.customer_state, c.customer_city
    FROM fact_orders f JOIN dim_customers c USING (customer_id)
    WHERE f.order_status = 'DELIVERED' AND f.order_purchase_timestamp IS NOT NULL
), per AS (
    SELECT customer_key, min(order_purchase_timestamp) AS first_purchase, max(order_purchase_timestamp) AS last_purchase,
        count(*) AS frequency, CAST(sum(payment_value) AS DECIMAL(38,2)) AS monetary, avg(payment_value)::DOUBLE AS avg_order_value,
        count(DISTINCT order_purchase_date) AS purchase_days,
        arg_max(customer_state, (order_purchase_timestamp, order_id)) AS customer_state,
        arg_max(customer_city, (order_purchase_timestamp, order_id)) AS customer_city
    FROM o GROUP BY 1
), peak AS (
    SELECT customer_key, max(n) AS peak_month_orders FROM (SELECT customer_key, month(order_purchase_date) AS m, count(*) AS n FROM o GROUP BY 1, 2) GROUP BY 1
), d AS (
    SELECT per.*, peak.peak_month_orders,
        CAST(DATE '2018-12-31' - CAST(last_purchase AS DATE) AS INTEGER) AS recency_days,
        CAST(CAST(last_purchase AS DATE) - CAST(first_purchase AS DATE) AS INTEGER) AS lifespan_days
    FROM per JOIN peak USING (customer_key)
)
SELECT customer_key, first_purchase, last_purchase, frequency, monetary, avg_order_value, purchase_days, recency_days, lifespan_days,
    peak_month_orders,
    CASE WHEN lifespan_days > 0 THEN CAST((2 * purchase_days * 10000 + lifespan_days) // (2 * lifespan_days) AS DOUBLE) / 100 ELSE 0.0 END AS purchase_regularity,
    CAST(CASE WHEN lifespan_days * 12 >= 365
              THEN (2 * CAST(monetary * 100 AS HUGEINT) * lifespan_days + 365) // (2 * 365)
              ELSE (2 * CAST(monetary * 100 AS HUGEINT) + 12) // 24 END AS DOUBLE) / 100 AS predicted_clv,
    customer_state, customer_city
FROM d
