-- needs: silver_order_items
-- Order lines priced more than three sample deviations from the mean.
WITH s AS (SELECT avg(price)::DOUBLE AS m, stddev_samp(price)::DOUBLE AS sd FROM silver_order_items)
SELECT order_id, order_item_id, price, s.m AS mean_price, s.sd AS stddev_price
FROM silver_order_items, s WHERE price IS NOT NULL AND s.sd > 0 AND abs(price::DOUBLE - s.m) > 3 * s.sd
