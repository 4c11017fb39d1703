{{revenue}} / count(total_amount)
