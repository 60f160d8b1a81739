-- needs: dim_sellers
-- Sellers with the highest item revenue.
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, seller_id) AS INTEGER) AS rank, seller_id, seller_city, seller_state,
       total_orders, total_items_sold, total_revenue
FROM dim_sellers ORDER BY total_revenue DESC, seller_id LIMIT 10
