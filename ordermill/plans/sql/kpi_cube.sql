SELECT grouping(city, category, payment_type, loyalty_tier)::INT AS rolled_up,
    city, category, payment_type, loyalty_tier, count(*) AS order_count, {{kpis}}
FROM orders_live
GROUP BY CUBE (city, category, payment_type, loyalty_tier)
HAVING count(*) > 0
