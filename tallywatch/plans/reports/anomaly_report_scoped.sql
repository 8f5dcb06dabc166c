WITH in_range AS (
  SELECT * FROM order_days WHERE transaction_date BETWEEN DATE '2024-02-01' AND DATE '2024-05-31'
), judged AS (
  SELECT txn_count, coalesce((txn_count - avg(txn_count) OVER w) / nullif(stddev_pop(txn_count) OVER w, 0), 0) AS z,
         txn_count >= 2 AND count(*) OVER w >= 14 AND round(abs(z), 9) >= 2.5 AS flagged,
         CASE WHEN flagged AND orderservice IS NOT NULL THEN txn_count END AS flagged_txns
  FROM in_range
  WHERE (orderservice IN (SELECT orderservice FROM watchlists WHERE list_name = 'priority')
       OR NOT EXISTS (SELECT 1 FROM watchlists WHERE list_name = 'priority'))
  WINDOW w AS (PARTITION BY orderservice)
)
SELECT (SELECT least(count(*), 5000) FROM (SELECT DISTINCT orderservice FROM in_range)) AS listed_orders,
       CAST(coalesce(sum(txn_count), 0) AS BIGINT) AS total_txns,
       count(*) FILTER (flagged) AS anomaly_days,
       CAST(coalesce(sum(flagged_txns), 0) AS BIGINT) AS anomaly_txns,
       coalesce(anomaly_txns / nullif(total_txns, 0), 0) AS anomaly_share
FROM judged
