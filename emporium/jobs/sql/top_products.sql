-- needs: dim_products
-- Best-selling products by units sold.
SELECT CAST(row_number() OVER (ORDER BY units_sold DESC NULLS LAST, product_id) AS INTEGER) AS rank, product_id,
       category_name_english, units_sold, avg_price
FROM dim_products ORDER BY units_sold DESC NULLS LAST, product_id LIMIT 8
