SELECT * FROM snap_orders WHERE order_number NOT IN (SELECT order_number FROM shop_orders)
