SELECT product_line,
       sum(quantity_ordered)::BIGINT AS units,
       sum(quantity_ordered * price_each::DECIMAL(21, 2))::DECIMAL(31, 2) AS revenue
FROM shop_orderdetails
JOIN shop_orders USING (order_number)
JOIN shop_products USING (product_code)
JOIN shop_product_lines USING (product_line)
WHERE status = 'Shipped' AND year(order_date) = 2005
GROUP BY product_line
ORDER BY units DESC NULLS LAST, product_line
LIMIT 1
