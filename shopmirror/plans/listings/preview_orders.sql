SELECT * FROM shop_orders ORDER BY order_number LIMIT 20
