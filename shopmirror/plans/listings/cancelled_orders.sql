SELECT * FROM shop_orders WHERE status = 'Cancelled'
