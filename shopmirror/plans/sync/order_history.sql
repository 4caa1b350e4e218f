WITH timeline AS (
    SELECT *, 'I' AS op FROM shop_orders
    UNION ALL BY NAME
    SELECT DISTINCT * FROM order_changes
), states AS (
    SELECT *,
           CASE WHEN op <> 'D' THEN
               (order_date, required_date, shipped_date, status, comments, customer_number)
           END AS state
    FROM timeline
), effective AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY order_number ORDER BY change_id NULLS FIRST)
)
SELECT order_number, order_date, required_date, shipped_date, status, comments, customer_number,
       (count(state) OVER same_order)::INT AS version,
       changed_at AS valid_from,
       lead(changed_at) OVER same_order AS valid_to
FROM effective
WINDOW same_order AS (PARTITION BY order_number ORDER BY change_id NULLS FIRST)
QUALIFY op <> 'D'
