SELECT transaction_id, orderservice, transaction_timestamp, transaction_date, amount
FROM all_rows WHERE transaction_date BETWEEN DATE '2024-02-01' AND DATE '2024-05-31'
