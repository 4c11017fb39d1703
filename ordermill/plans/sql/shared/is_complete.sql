(order_id || order_timestamp || customer_id || product_id || category || quantity || unit_price
    || discount || tax || shipping_cost || total_amount || payment_type || payment_status || city
    || country || loyalty_tier || order_status IS NOT NULL)
