SELECT *, avg(txn_count) OVER w AS mean_count, stddev_pop(txn_count) OVER w AS std_count,
       count(*) OVER w AS other_days, (txn_count - mean_count) / nullif(std_count, 0) AS z_score
FROM order_days
WINDOW w AS (PARTITION BY orderservice ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
QUALIFY other_days >= 9 AND coalesce(round(abs(z_score), 9) >= 3, txn_count <> mean_count)
