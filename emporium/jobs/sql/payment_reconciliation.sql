-- needs: silver_orders, silver_order_items, silver_payments
-- Orders whose payments differ from what their lines cost.
WITH due AS (SELECT order_id, coalesce(sum(total_item_value), 0) AS due FROM silver_order_items GROUP BY 1),
paid AS (SELECT order_id, coalesce(sum(payment_value), 0) AS paid FROM silver_payments GROUP BY 1)
SELECT order_id, order_status, coalesce(due, 0) AS amount_due, coalesce(paid, 0) AS amount_paid, coalesce(paid, 0) - coalesce(due, 0) AS difference,
    CASE WHEN paid IS NULL THEN 'NO_PAYMENT' WHEN due IS NULL THEN 'NO_ITEMS' WHEN paid < due THEN 'UNDERPAID' ELSE 'OVERPAID' END AS result
FROM due FULL JOIN paid USING (order_id) LEFT JOIN silver_orders USING (order_id)
WHERE paid IS NULL OR due IS NULL OR paid <> due
