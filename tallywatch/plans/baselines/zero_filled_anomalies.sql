WITH calendar AS (
  SELECT orderservice,
         CAST(unnest(generate_series(min(transaction_date), max(transaction_date), INTERVAL 1 DAY)) AS DATE) AS day
  FROM order_days GROUP BY orderservice
), filled AS (
  SELECT c.orderservice, c.day AS transaction_date, coalesce(d.txn_count, 0) AS txn_count
  FROM calendar c LEFT JOIN order_days d
    ON d.orderservice IS NOT DISTINCT FROM c.orderservice AND d.transaction_date = c.day
)
SELECT *, avg(txn_count) OVER w AS mean_count, stddev_pop(txn_count) OVER w AS std_count,
       count(*) OVER w AS days_observed,
       coalesce((txn_count - mean_count) / nullif(std_count, 0), 0) AS z_score
FROM filled WINDOW w AS (PARTITION BY orderservice)
QUALIFY days_observed >= 10 AND round(abs(z_score), 9) >= 3
