{{revenue}} AS revenue, {{average}} AS avg_order_value, {{failure_counts}}
