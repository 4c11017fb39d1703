SELECT city, count(*) AS order_count, {{kpis}} FROM {{history}} GROUP BY city
