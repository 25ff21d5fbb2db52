SELECT * FROM {transactions_clean lines=combine_sheets}
