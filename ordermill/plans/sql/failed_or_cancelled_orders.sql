SELECT order_id, city, total_amount AS order_value, payment_status, order_status,
    coalesce(payment_status = 'failed', false) AS is_failed,
    coalesce(order_status = 'cancelled', false) AS is_cancelled
FROM orders_live
WHERE is_failed OR is_cancelled
