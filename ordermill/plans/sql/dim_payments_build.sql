SELECT DISTINCT payment_type, payment_status FROM fact_orders
