SELECT orderservice, CAST(transaction_timestamp AS DATE) AS transaction_date,
       count(DISTINCT transaction_id) AS txn_count
FROM feed_messages WHERE reason IS NULL GROUP BY ALL
