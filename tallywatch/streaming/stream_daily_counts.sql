SELECT orderservice, transaction_date, count(*) AS txn_count,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(22,2)) AS total_amount, max(ingested_at) AS last_ingested_at
FROM dated_rows GROUP BY ALL
