SELECT customer_number, replace(phone, ' ', '') AS phone FROM shop_customers
