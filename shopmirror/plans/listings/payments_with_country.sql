SELECT shop_payments.*, country FROM shop_payments JOIN shop_customers USING (customer_number)
