SELECT country, city, category, count(*) AS order_count,
    count(*) / sum(count(*)) OVER (PARTITION BY country, city) AS local_share,
    local_share * sum(count(*)) OVER () / sum(count(*)) OVER (PARTITION BY category) AS lift
FROM {{history}}
WHERE country || city || category IS NOT NULL
GROUP BY country, city, category
