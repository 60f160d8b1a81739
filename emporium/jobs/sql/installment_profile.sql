-- needs: fact_orders
-- Average payment for the twelve lowest installment counts.
SELECT max_installments AS installments, count(*) AS orders, avg(payment_value)::DOUBLE AS avg_payment
FROM fact_orders WHERE payment_count > 0 GROUP BY 1 ORDER BY 1 NULLS LAST LIMIT 12
