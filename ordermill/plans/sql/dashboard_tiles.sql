SELECT if(count(*) = 0, 'N/A', format('${:,.2f}', coalesce({{revenue}}, 0))) AS total_revenue,
    if(count(*) = 0, 'N/A', count(*)::VARCHAR) AS total_orders,
    if(count(*) = 0, 'N/A', format('${:,.2f}', {{average}})) AS average_order_value
FROM orders_live
