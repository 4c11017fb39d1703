SELECT DISTINCT city, country FROM fact_orders
