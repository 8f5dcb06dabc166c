WITH judged AS (
  SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month_start, txn_count,
         coalesce((txn_count - avg(txn_count) OVER w) / nullif(stddev_pop(txn_count) OVER w, 0), 0) AS z,
         count(*) OVER w >= 10 AND round(abs(z), 9) >= 3 AS flagged,
         CASE WHEN flagged AND orderservice IS NOT NULL THEN txn_count END AS flagged_txns
  FROM order_days WINDOW w AS (PARTITION BY orderservice, date_trunc('month', transaction_date))
)
SELECT month_start, CAST(coalesce(sum(txn_count), 0) AS BIGINT) AS total_txns,
       count(*) FILTER (flagged) AS anomaly_days,
       CAST(coalesce(sum(flagged_txns), 0) AS BIGINT) AS anomaly_txns,
       coalesce(anomaly_txns / nullif(total_txns, 0), 0) AS anomaly_share
FROM judged GROUP BY month_start
