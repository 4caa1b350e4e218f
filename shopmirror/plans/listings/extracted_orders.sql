SELECT * FROM snap_orders
