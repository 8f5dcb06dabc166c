SELECT *, avg(txn_count) OVER w AS mean_count, stddev_pop(txn_count) OVER w AS std_count,
       count(*) OVER w AS days_observed,
       coalesce((txn_count - mean_count) / nullif(std_count, 0), 0) AS z_score
FROM (SELECT orderservice, transaction_date, count(*) AS txn_count FROM all_rows GROUP BY ALL)
WINDOW w AS (PARTITION BY orderservice)
QUALIFY days_observed >= 27 AND txn_count >= 6 AND round(abs(z_score), 9) >= 2
