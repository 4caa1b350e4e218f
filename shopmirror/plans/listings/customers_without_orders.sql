SELECT * FROM shop_customers ANTI JOIN shop_orders USING (customer_number)
