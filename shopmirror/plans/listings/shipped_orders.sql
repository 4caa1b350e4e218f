SELECT * FROM shop_orders WHERE status = 'Shipped' AND year(order_date) = 2005
