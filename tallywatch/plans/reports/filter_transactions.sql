SELECT transaction_id, orderservice, transaction_timestamp, transaction_date, amount
FROM all_rows
WHERE transaction_date BETWEEN DATE '2024-02-01' AND DATE '2024-05-31'
  AND (orderservice IN (SELECT orderservice FROM watchlists WHERE list_name = 'warranty')
       OR NOT EXISTS (SELECT 1 FROM watchlists WHERE list_name = 'warranty'))
