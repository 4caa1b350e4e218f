SELECT * FROM snap_orders EXCEPT SELECT * FROM shop_orders
