SELECT transaction_id, orderservice, transaction_timestamp, transaction_date, amount
FROM all_rows
WHERE (orderservice IN (SELECT orderservice FROM watchlists WHERE list_name = 'disputed')
       OR NOT EXISTS (SELECT 1 FROM watchlists WHERE list_name = 'disputed'))
