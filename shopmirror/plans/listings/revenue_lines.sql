SELECT order_number, order_date, product_code, product_line,
       (quantity_ordered * price_each::DECIMAL(21, 2))::DECIMAL(21, 2) AS amount
FROM shop_orderdetails
JOIN shop_orders USING (order_number)
JOIN shop_products USING (product_code)
JOIN shop_product_lines USING (product_line)
WHERE status = 'Shipped' AND year(order_date) = 2005
