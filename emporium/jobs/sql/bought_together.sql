-- needs: silver_order_items
-- Pairs of products that share a basket.
WITH baskets AS (SELECT DISTINCT order_id, product_id FROM silver_order_items WHERE product_id IS NOT NULL),
alone AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY 1),
pairs AS (
    SELECT a.product_id, b.product_id AS other_product_id, count(*) AS orders_together
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY 1, 2
)
SELECT p.*, orders_together / a.n AS confidence, orders_together / a.n / (b.n / (SELECT count(DISTINCT order_id) FROM baskets)) AS lift
FROM pairs p JOIN alone a USING (product_id) JOIN alone b ON b.product_id = p.other_product_id
