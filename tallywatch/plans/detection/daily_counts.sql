SELECT orderservice, transaction_date, count(*) AS txn_count FROM all_rows GROUP BY ALL
