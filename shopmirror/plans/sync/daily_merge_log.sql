WITH timeline AS (
    SELECT order_number, change_id, changed_at::DATE AS day,
           CASE WHEN op <> 'D' THEN
               (order_date, required_date, shipped_date, status, comments, customer_number)
           END AS state
    FROM (SELECT *, 'I' AS op FROM shop_orders UNION ALL BY NAME FROM order_changes)
), touched AS (
    SELECT DISTINCT order_number, changed_at::DATE AS merge_date FROM order_changes
), compared AS (
    SELECT merge_date,
           (SELECT state FROM timeline t
            WHERE t.order_number = touched.order_number AND (day IS NULL OR day < merge_date)
            ORDER BY change_id DESC NULLS LAST LIMIT 1) AS earlier,
           (SELECT state FROM timeline t
            WHERE t.order_number = touched.order_number AND day <= merge_date
            ORDER BY change_id DESC LIMIT 1) AS later
    FROM touched
), days AS (
    SELECT merge_date,
           count(*) FILTER (earlier IS NULL AND later IS NOT NULL) AS inserted,
           count(*) FILTER (
               earlier IS NOT NULL AND later IS NOT NULL AND earlier IS DISTINCT FROM later
           ) AS updated,
           count(*) FILTER (earlier IS NOT NULL AND later IS NULL) AS deleted
    FROM compared
    GROUP BY merge_date
)
SELECT *,
       ((SELECT count(*) FROM shop_orders)
        + sum(inserted - deleted) OVER (ORDER BY merge_date))::BIGINT AS row_count
FROM days
