WITH deciding AS (
    SELECT * FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY order_number ORDER BY change_id DESC) = 1
), final_orders AS (
    SELECT status, customer_number FROM shop_orders ANTI JOIN deciding USING (order_number)
    UNION ALL
    SELECT status, customer_number FROM deciding WHERE op <> 'D'
)
SELECT country, count(*) AS count
FROM final_orders JOIN shop_customers USING (customer_number)
WHERE status = 'Cancelled'
GROUP BY country
