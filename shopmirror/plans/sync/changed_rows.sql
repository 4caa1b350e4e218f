SELECT order_number, product_code, quantity_ordered, price_each, order_line_number
FROM shop_orderdetails
EXCEPT
SELECT order_number, product_code, quantity_ordered, price_each, order_line_number
FROM snap_orderdetails
