SELECT country,
       year(order_date)::INT AS order_year,
       count(*) AS order_count,
       count(*) FILTER (status = 'Cancelled') AS cancelled_count,
       count(*) FILTER (status = 'Cancelled') / count(*) AS cancellation_rate
FROM shop_orders
JOIN shop_customers USING (customer_number)
GROUP BY 1, 2
