SELECT status, count(*) AS count FROM shop_orders GROUP BY status
