SELECT country, count(*) AS count
FROM shop_orders
JOIN shop_customers USING (customer_number)
WHERE status = 'Cancelled'
GROUP BY country
ORDER BY count DESC, country NULLS LAST
