-- needs: silver_orders, silver_payments
-- Statuses and payment types outside their declared lists.
SELECT 'silver_orders' AS table_name, 'order_status' AS column_name, order_id AS row_key, order_status AS value FROM silver_orders
WHERE order_status IS NOT NULL AND order_status NOT IN ('DELIVERED', 'SHIPPED', 'CANCELED', 'UNAVAILABLE', 'INVOICED', 'PROCESSING', 'CREATED', 'APPROVED')
UNION ALL SELECT 'silver_payments', 'payment_type', order_id || '|' || payment_sequential, payment_type FROM silver_payments
WHERE payment_type IS NOT NULL AND payment_type NOT IN ('credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined')
