count(*) FILTER (payment_status = 'failed') AS failed_payments,
count(*) FILTER (order_status = 'cancelled') AS cancelled_orders
