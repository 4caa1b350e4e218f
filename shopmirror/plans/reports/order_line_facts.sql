SELECT order_number, order_line_number, order_date, year(order_date)::INT AS order_year, status,
       customer_number, country, product_code, product_line, quantity_ordered, price_each,
       (quantity_ordered * price_each::DECIMAL(21, 2))::DECIMAL(21, 2) AS amount
FROM shop_orderdetails
JOIN shop_orders USING (order_number)
JOIN shop_products USING (product_code)
JOIN shop_product_lines USING (product_line)
LEFT JOIN shop_customers USING (customer_number)
