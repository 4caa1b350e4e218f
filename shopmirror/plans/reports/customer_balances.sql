WITH bills AS (
    SELECT customer_number,
           sum(quantity_ordered * price_each::DECIMAL(21, 2))::DECIMAL(31, 2) AS debit
    FROM shop_orderdetails JOIN shop_orders USING (order_number)
    WHERE status = 'Shipped'
    GROUP BY customer_number
), cheques AS (
    SELECT customer_number, sum(amount) AS credit
    FROM (SELECT DISTINCT * FROM shop_payments)
    GROUP BY customer_number
)
SELECT customer_number,
       coalesce(debit, 0)::DECIMAL(31, 2) AS billed,
       coalesce(credit, 0)::DECIMAL(31, 2) AS paid,
       (billed - paid)::DECIMAL(31, 2) AS balance
FROM shop_customers
LEFT JOIN bills USING (customer_number)
LEFT JOIN cheques USING (customer_number)
