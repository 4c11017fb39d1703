SELECT city, {{kpis}} FROM fact_orders GROUP BY city
