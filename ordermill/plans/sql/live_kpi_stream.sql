SELECT if(grouping(city) = 1, 'total', 'city') AS scope, city, count(*) AS order_count,
    coalesce({{revenue}}, 0) AS revenue, {{average}} AS avg_order_value, {{failure_counts}}
FROM {{first_arrivals}}
GROUP BY ROLLUP (city)
HAVING grouping(city) = 1 OR city IS NOT NULL
