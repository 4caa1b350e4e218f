SELECT CASE
           WHEN o.order_number IS NULL THEN 'no_order'
           WHEN status IS DISTINCT FROM 'Shipped' THEN 'not_shipped'
           WHEN year(order_date) IS DISTINCT FROM 2005 THEN 'other_year'
           WHEN p.product_code IS NULL THEN 'no_product'
           WHEN l.product_line IS NULL THEN 'no_product_line'
           WHEN quantity_ordered IS NULL OR price_each IS NULL THEN 'no_amount'
           ELSE 'counted'
       END AS reason,
       count(*) AS line_count,
       sum(quantity_ordered * price_each::DECIMAL(21, 2))::DECIMAL(31, 2) AS amount
FROM shop_orderdetails d
LEFT JOIN shop_orders o ON o.order_number = d.order_number
LEFT JOIN shop_products p ON p.product_code = d.product_code
LEFT JOIN shop_product_lines l ON l.product_line = p.product_line
GROUP BY reason
