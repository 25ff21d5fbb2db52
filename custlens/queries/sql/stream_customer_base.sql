SELECT * FROM {customer_base}
