SELECT date_trunc('hour', changed_at) AS hour_start,
       count(*) AS change_count,
       count(*) FILTER (op = 'I') AS inserts,
       count(*) FILTER (op = 'U') AS updates,
       count(*) FILTER (op = 'D') AS deletes,
       count(*) FILTER (published_at > changed_at + INTERVAL 10 MINUTES) AS late_count
FROM (SELECT DISTINCT * FROM order_changes)
GROUP BY 1
