SELECT customer_number, customer_name, credit_limit
FROM shop_customers
ORDER BY credit_limit DESC NULLS LAST, customer_number
