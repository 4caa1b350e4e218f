WITH fields AS (
    SELECT order_number,
           unnest(['order_date', 'required_date', 'shipped_date',
                   'status', 'comments', 'customer_number']) AS column_name,
           unnest([s.order_date::TEXT, s.required_date::TEXT, s.shipped_date::TEXT,
                   s.status, s.comments, s.customer_number::TEXT]) AS old_value,
           unnest([l.order_date::TEXT, l.required_date::TEXT, l.shipped_date::TEXT,
                   l.status, l.comments, l.customer_number::TEXT]) AS new_value
    FROM snap_orders s JOIN shop_orders l USING (order_number)
)
SELECT * FROM fields WHERE old_value IS DISTINCT FROM new_value
