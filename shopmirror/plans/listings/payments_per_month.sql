SELECT date_trunc('month', payment_date)::DATE AS payment_month,
       sum(amount)::DECIMAL(31, 2) AS amount
FROM shop_payments
GROUP BY 1
