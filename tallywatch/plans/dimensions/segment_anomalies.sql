WITH versions AS (
  SELECT * FROM customer_segments QUALIFY version_id = max(version_id) OVER (PARTITION BY customer_id, valid_from)
), segment_days AS (
  SELECT coalesce(v.segment, 'unknown') AS segment, transaction_date, count(*) AS txn_count
  FROM dated_rows LEFT JOIN service_orders o USING (orderservice)
  ASOF LEFT JOIN versions v ON o.customer_id = v.customer_id AND transaction_timestamp >= valid_from
  GROUP BY ALL
)
SELECT *, avg(txn_count) OVER w AS mean_count, stddev_pop(txn_count) OVER w AS std_count,
       count(*) OVER w AS days_observed,
       coalesce((txn_count - mean_count) / nullif(std_count, 0), 0) AS z_score
FROM segment_days WINDOW w AS (PARTITION BY segment)
QUALIFY days_observed >= 10 AND round(abs(z_score), 9) >= 3
