-- needs: fact_orders
-- Monthly revenue per payment method, card share and installments.
WITH g AS (
    SELECT date_trunc('month', order_purchase_date)::DATE AS order_month,
        CAST(coalesce(sum(payment_value) FILTER (WHERE contains(payment_type, 'credit_card')), 0) AS DECIMAL(38,2)) AS revenue_credit_card,
        CAST(coalesce(sum(payment_value) FILTER (WHERE contains(payment_type, 'boleto')), 0) AS DECIMAL(38,2)) AS revenue_boleto,
        CAST(coalesce(sum(payment_value) FILTER (WHERE contains(payment_type, 'debit_card')), 0) AS DECIMAL(38,2)) AS revenue_debit_card,
        CAST(coalesce(sum(payment_value) FILTER (WHERE contains(payment_type, 'voucher')), 0) AS DECIMAL(38,2)) AS revenue_voucher,
        sum(payment_value) AS total, avg(max_installments) AS avg_installments
    FROM fact_orders GROUP BY 1
)
SELECT order_month, revenue_credit_card, revenue_boleto, revenue_debit_card, revenue_voucher,
    CASE WHEN total <> 0 THEN revenue_credit_card::DOUBLE / total::DOUBLE ELSE 0 END AS credit_card_share, avg_installments
FROM g
