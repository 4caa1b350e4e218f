SELECT order_number, product_code,
       s.quantity_ordered AS old_quantity, l.quantity_ordered AS new_quantity,
       s.price_each AS old_price, l.price_each AS new_price
FROM snap_orderdetails s JOIN shop_orderdetails l USING (order_number, product_code)
WHERE s.quantity_ordered IS DISTINCT FROM l.quantity_ordered
   OR s.price_each IS DISTINCT FROM l.price_each
