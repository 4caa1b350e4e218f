SELECT order_number, order_date, customer_number, customer_name, country
FROM shop_orders JOIN shop_customers USING (customer_number)
WHERE status = 'Cancelled'
