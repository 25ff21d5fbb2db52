SELECT * FROM transactions_raw WHERE invoice_date < (SELECT opens FROM {backtest_period})
