-- needs: daily_usage
-- Budget share of 20 credits used in the last 30 days, with status and alert level.
WITH t AS (SELECT CAST(coalesce(sum(credits), 0) AS DECIMAL(38,9)) AS total_credits FROM daily_usage)
SELECT total_credits, CAST(round(total_credits * 3.00, 2) AS DECIMAL(38,2)) AS total_cost,
    CAST(round(CAST(total_credits AS DECIMAL(38,9)) * 100 / 20, 1) AS DOUBLE) AS budget_used_pct,
    CASE WHEN total_credits * 100 / 20 > 100 THEN 'over_budget' WHEN total_credits * 100 / 20 > 75 THEN 'warning' ELSE 'healthy' END AS status,
    CASE WHEN total_credits * 100 / 20 <= 75 THEN NULL WHEN total_credits * 100 / 20 < 100 THEN 'warning' ELSE 'critical' END AS alert_severity
FROM t
