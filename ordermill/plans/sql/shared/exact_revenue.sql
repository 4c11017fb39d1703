sum(total_amount::DECIMAL(18, 2))
