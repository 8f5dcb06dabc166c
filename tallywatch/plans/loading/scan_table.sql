SELECT * FROM service_transactions
