{{exact_revenue}}::DOUBLE
