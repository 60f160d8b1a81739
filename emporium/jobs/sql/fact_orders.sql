-- needs: silver_orders, silver_order_items, silver_payments, silver_reviews
-- One row per order; children aggregated per order before the join.
WITH li AS (
    SELECT order_id, count(*) AS total_items, count(DISTINCT product_id) AS distinct_products,
           count(DISTINCT seller_id) AS distinct_sellers, sum(price) AS total_product_value,
           sum(freight_value) AS total_freight, sum(total_item_value) AS total_value
    FROM silver_order_items GROUP BY order_id
), pay AS (
    SELECT order_id, sum(payment_value) AS payment_value, count(*) AS payment_count,
           max(payment_installments) AS max_installments,
           NULLIF(array_to_string(list_sort(list_distinct(list(payment_type))), ', '), '') AS payment_type
    FROM silver_payments GROUP BY order_id
), rev AS (
    SELECT order_id, avg(review_score) AS avg_review_score, count(*) AS review_count
    FROM silver_reviews WHERE order_id IS NOT NULL GROUP BY order_id
), j AS (
    SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp, o.order_delivered_customer_date,
        o.order_estimated_delivery_date, o.order_purchase_date,
        CAST(strftime(o.order_purchase_date, '%Y%m%d') AS INTEGER) AS order_date_key,
        o.actual_delivery_days, o.estimated_delivery_days, o.delivery_performance,
        CAST(coalesce(li.total_items, 0) AS BIGINT) AS total_items,
        CAST(coalesce(li.distinct_products, 0) AS BIGINT) AS distinct_products,
        CAST(coalesce(li.distinct_sellers, 0) AS BIGINT) AS distinct_sellers,
        CAST(coalesce(li.total_product_value, 0) AS DECIMAL(28,2)) AS total_product_value,
        CAST(coalesce(li.total_freight, 0) AS DECIMAL(28,2)) AS total_freight,
        CAST(coalesce(li.total_value, 0) AS DECIMAL(28,2)) AS total_value,
        CAST(coalesce(pay.payment_value, 0) AS DECIMAL(28,2)) AS payment_value,
        CAST(coalesce(pay.payment_count, 0) AS BIGINT) AS payment_count,
        CAST(coalesce(pay.max_installments, 0) AS BIGINT) AS max_installments,
        pay.payment_type,
        coalesce(rev.avg_review_score, 0.0) AS avg_review_score,
        CAST(coalesce(rev.review_count, 0) AS BIGINT) AS review_count
    FROM silver_orders o
    LEFT JOIN li USING (order_id) LEFT JOIN pay USING (order_id) LEFT JOIN rev USING (order_id)
)
SELECT *,
    CAST(payment_value - total_product_value - total_freight AS DECIMAL(28,2)) AS profit_margin,
    CASE WHEN total_value > 0 THEN CAST((sign(CAST((payment_value - total_value) * 100 AS HUGEINT) * 10000) * ((2 * abs(CAST((payment_value - total_value) * 100 AS HUGEINT) * 10000) + (CAST(total_value * 100 AS HUGEINT))) // (2 * (CAST(total_value * 100 AS HUGEINT))))) AS DOUBLE) / 100 ELSE 0.0 END AS profit_margin_pct,
    CASE WHEN total_product_value > 0 THEN CAST((sign(CAST(total_freight * 100 AS HUGEINT) * 10000) * ((2 * abs(CAST(total_freight * 100 AS HUGEINT) * 10000) + (CAST(total_product_value * 100 AS HUGEINT))) // (2 * (CAST(total_product_value * 100 AS HUGEINT))))) AS DOUBLE) / 100 ELSE 0.0 END AS freight_ratio_pct
FROM j
