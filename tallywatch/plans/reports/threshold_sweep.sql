WITH settings AS (
  SELECT CAST(halves / 2 AS DECIMAL(2,1)) AS z_threshold, min_days, min_txn_count
  FROM range(2, 11) z(halves), unnest([5, 10, 30, 90]) d(min_days), unnest([1, 5, 20, 100]) c(min_txn_count)
)
SELECT z_threshold, min_days, min_txn_count, count(txn_count) AS anomaly_days,
       count(DISTINCT orderservice) AS anomaly_orders,
       CAST(coalesce(sum(txn_count) FILTER (orderservice IS NOT NULL), 0) AS BIGINT) AS anomaly_txns,
       coalesce(anomaly_txns / nullif((SELECT count(*) FROM dated_rows), 0), 0) AS anomaly_share
FROM settings LEFT JOIN scored_days
  ON round(abs(z_score), 9) >= z_threshold AND days_observed >= min_days AND txn_count >= min_txn_count
GROUP BY z_threshold, min_days, min_txn_count
