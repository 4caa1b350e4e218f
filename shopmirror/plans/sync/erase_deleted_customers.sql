WITH customers AS (
    SELECT customer_number FROM snap_customers ANTI JOIN shop_customers USING (customer_number)
), orders AS (
    SELECT order_number FROM snap_orders SEMI JOIN customers USING (customer_number)
), counts (table_name, rows_before, rows_removed) AS (
    SELECT 'snap_customers', (SELECT count(*) FROM snap_customers), count(*) FROM customers
    UNION ALL
    SELECT 'snap_orders', (SELECT count(*) FROM snap_orders), count(*) FROM orders
    UNION ALL
    SELECT 'snap_orderdetails', (SELECT count(*) FROM snap_orderdetails), count(*)
    FROM snap_orderdetails SEMI JOIN orders USING (order_number)
    UNION ALL
    SELECT 'shop_payments', (SELECT count(*) FROM shop_payments), count(*)
    FROM shop_payments SEMI JOIN customers USING (customer_number)
)
SELECT *, rows_before - rows_removed AS rows_after FROM counts
