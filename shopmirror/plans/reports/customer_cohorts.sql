WITH orders AS (
    SELECT order_number, customer_number, date_trunc('month', order_date)::DATE AS order_month,
           min(order_month) OVER (PARTITION BY customer_number) AS cohort_month
    FROM shop_orders SEMI JOIN shop_customers USING (customer_number)
    WHERE status = 'Shipped' AND order_date IS NOT NULL
), sizes AS (
    SELECT cohort_month, count(DISTINCT customer_number) AS cohort_size FROM orders GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, order_month)::INT AS months_since, cohort_size,
       count(DISTINCT customer_number) AS active_customers,
       count(DISTINCT order_number) AS order_count,
       coalesce(sum(quantity_ordered::DECIMAL(19, 0) * price_each), 0)::DECIMAL(31, 2) AS revenue
FROM orders JOIN sizes USING (cohort_month) LEFT JOIN shop_orderdetails USING (order_number)
GROUP BY ALL
