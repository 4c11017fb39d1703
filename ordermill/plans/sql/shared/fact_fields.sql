order_id, customer_id, product_id, order_timestamp, city, country, payment_type, payment_status,
quantity, unit_price, discount, tax, shipping_cost, total_amount, order_status
