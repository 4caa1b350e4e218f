SELECT country,
       count(DISTINCT order_number) AS order_count,
       count(*) AS line_count,
       sum(quantity_ordered)::BIGINT AS item_count,
       row_number() OVER (
           ORDER BY sum(quantity_ordered) DESC NULLS LAST, country NULLS LAST
       )::INT AS position
FROM shop_orderdetails
JOIN shop_orders USING (order_number)
JOIN shop_customers USING (customer_number)
WHERE status = 'Cancelled'
GROUP BY country
