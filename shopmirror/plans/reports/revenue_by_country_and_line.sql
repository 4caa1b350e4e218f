SELECT CASE grouping(country, product_line)
           WHEN 0 THEN 'country_line' WHEN 1 THEN 'country' WHEN 2 THEN 'line' ELSE 'total'
       END AS grain,
       country,
       product_line,
       count(*) AS line_count,
       sum(quantity_ordered * price_each::DECIMAL(21, 2))::DECIMAL(31, 2) AS revenue
FROM shop_orderdetails
JOIN shop_orders USING (order_number)
JOIN shop_products USING (product_code)
JOIN shop_product_lines USING (product_line)
LEFT JOIN shop_customers USING (customer_number)
WHERE status = 'Shipped' AND year(order_date) = 2005
GROUP BY CUBE (country, product_line)
HAVING count(*) > 0
