SELECT customer_number, 'order' AS kind, order_number::TEXT AS document, order_date AS entry_date,
       sum(quantity_ordered * price_each::DECIMAL(21, 2))::DECIMAL(31, 2) AS amount
FROM shop_orderdetails JOIN shop_orders USING (order_number)
WHERE status = 'Shipped'
GROUP BY customer_number, order_number, order_date
UNION ALL
SELECT customer_number, 'cheque', check_number, payment_date, -amount
FROM (SELECT DISTINCT * FROM shop_payments)
