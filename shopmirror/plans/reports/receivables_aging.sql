WITH orders AS (
    SELECT order_number, customer_number, order_date,
           sum(quantity_ordered::DECIMAL(19, 0) * price_each) AS amount
    FROM shop_orders SEMI JOIN shop_customers USING (customer_number)
    JOIN shop_orderdetails USING (order_number)
    WHERE status = 'Shipped'
    GROUP BY ALL
), credits AS (
    SELECT customer_number, sum(amount) AS credit
    FROM (SELECT customer_number, amount FROM (SELECT DISTINCT * FROM shop_payments)
          UNION ALL
          SELECT customer_number, -amount FROM orders WHERE amount < 0)
    GROUP BY ALL
), owed AS (
    SELECT *,
           sum(amount) OVER (PARTITION BY customer_number
                             ORDER BY order_date NULLS FIRST, order_number)
           - greatest(credit, 0) AS unpaid
    FROM orders LEFT JOIN credits USING (customer_number)
    WHERE amount > 0
)
SELECT order_number, customer_number, order_date, amount::DECIMAL(31, 2) AS amount,
       least(amount, unpaid)::DECIMAL(31, 2) AS open_amount,
       (DATE '2006-03-31' - order_date)::INT AS age_days
FROM owed
WHERE unpaid > 0
