WITH bound AS (
  SELECT 'supplier' AS binding, CAST(l_suppkey AS VARCHAR) AS entity, CAST(l_shipdate AS DATE) AS transaction_date
  FROM lineitem
  UNION ALL SELECT 'user', CAST(user_id AS VARCHAR), CAST(ts AS DATE) FROM events
  UNION ALL SELECT 'type', event_type, CAST(ts AS DATE) FROM events
  UNION ALL SELECT 'customer', CAST(o_custkey AS VARCHAR), CAST(o_orderdate AS DATE) FROM orders
)
SELECT *, avg(txn_count) OVER w AS mean_count, stddev_pop(txn_count) OVER w AS std_count,
       count(*) OVER w AS days_observed,
       coalesce((txn_count - mean_count) / nullif(std_count, 0), 0) AS z_score
FROM (SELECT *, count(*) AS txn_count FROM bound WHERE transaction_date IS NOT NULL GROUP BY ALL)
WINDOW w AS (PARTITION BY binding, entity)
QUALIFY days_observed >= 10 AND round(abs(z_score), 9) >= 3
