SELECT orderservice, min(transaction_date) AS first_date, max(transaction_date) AS last_date,
       count(*) AS days_observed, CAST(sum(txn_count) AS BIGINT) AS total_txns,
       avg(txn_count) AS mean_count, stddev_pop(txn_count) AS std_count
FROM order_days GROUP BY orderservice
