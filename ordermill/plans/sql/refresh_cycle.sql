SELECT city, {{kpis}} FROM (FROM fact_orders UNION ALL BY NAME {{clean}}) GROUP BY city
