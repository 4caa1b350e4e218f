SELECT order_number, product_code, quantity_ordered, price_each, order_line_number
FROM snap_orderdetails SEMI JOIN shop_orderdetails USING (order_number, product_code)
