-- needs: silver_orders, silver_customers, silver_order_items, silver_products, silver_sellers, silver_payments, silver_reviews
-- Child rows whose foreign key has no real parent row.
SELECT 'silver_orders.customer_id' AS relationship, o.order_id AS row_key, o.customer_id AS foreign_key FROM silver_orders o
WHERE o.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.is_inferred = 0 AND c.customer_id = o.customer_id)
UNION ALL SELECT 'silver_order_items.order_id', i.order_id || '|' || i.order_item_id, i.order_id FROM silver_order_items i
WHERE i.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM silver_orders o WHERE o.is_inferred = 0 AND o.order_id = i.order_id)
UNION ALL SELECT 'silver_order_items.product_id', i.order_id || '|' || i.order_item_id, i.product_id FROM silver_order_items i
WHERE i.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM silver_products p WHERE p.is_inferred = 0 AND p.product_id = i.product_id)
UNION ALL SELECT 'silver_order_items.seller_id', i.order_id || '|' || i.order_item_id, i.seller_id FROM silver_order_items i
WHERE i.seller_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM silver_sellers s WHERE s.is_inferred = 0 AND s.seller_id = i.seller_id)
UNION ALL SELECT 'silver_payments.order_id', p.order_id || '|' || p.payment_sequential, p.order_id FROM silver_payments p
WHERE p.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM silver_orders o WHERE o.is_inferred = 0 AND o.order_id = p.order_id)
UNION ALL SELECT 'silver_reviews.order_id', r.review_id, r.order_id FROM silver_reviews r
WHERE r.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM silver_orders o WHERE o.is_inferred = 0 AND o.order_id = r.order_id)
