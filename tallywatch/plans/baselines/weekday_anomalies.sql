SELECT orderservice, transaction_date, CAST(isodow(transaction_date) AS INT) AS weekday, txn_count,
       avg(txn_count) OVER w AS mean_count, stddev_pop(txn_count) OVER w AS std_count,
       count(*) OVER w AS days_observed,
       coalesce((txn_count - mean_count) / nullif(std_count, 0), 0) AS z_score
FROM order_days WINDOW w AS (PARTITION BY orderservice, isodow(transaction_date))
QUALIFY days_observed >= 10 AND round(abs(z_score), 9) >= 3
