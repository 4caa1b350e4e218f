SELECT order_number, required_date, shipped_date, (shipped_date - required_date)::INT AS days_late
FROM shop_orders
WHERE shipped_date >= DATE '2005-01-01' AND shipped_date > required_date
