SELECT country, city,
    first_value(city) OVER (
        PARTITION BY country, lower(nfc_normalize(trim(city, ' '))) ORDER BY count(*) DESC, city
    ) AS usual_spelling,
    count(*) AS order_count,
    {{revenue}} AS revenue
FROM fact_orders
GROUP BY country, city
QUALIFY city <> usual_spelling
