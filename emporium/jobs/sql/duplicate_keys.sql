-- Landing business keys held by more than one row, with their counts.
SELECT 'raw_orders' AS table_name, trim(order_id) AS key_value, count(*) AS row_count FROM raw_orders
WHERE NULLIF(trim(order_id), '') IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'raw_customers', trim(customer_id), count(*) FROM raw_customers
WHERE NULLIF(trim(customer_id), '') IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'raw_order_items', trim(order_id) || '|' || trim(order_item_id), count(*) FROM raw_order_items
WHERE NULLIF(trim(order_id), '') IS NOT NULL AND NULLIF(trim(order_item_id), '') IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'raw_payments', trim(order_id) || '|' || trim(payment_sequential), count(*) FROM raw_payments
WHERE NULLIF(trim(order_id), '') IS NOT NULL AND NULLIF(trim(payment_sequential), '') IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'raw_products', trim(product_id), count(*) FROM raw_products
WHERE NULLIF(trim(product_id), '') IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'raw_reviews', trim(review_id), count(*) FROM raw_reviews
WHERE NULLIF(trim(review_id), '') IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'raw_sellers', trim(seller_id), count(*) FROM raw_sellers
WHERE NULLIF(trim(seller_id), '') IS NOT NULL GROUP BY 2 HAVING count(*) > 1
