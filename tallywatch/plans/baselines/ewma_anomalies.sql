WITH RECURSIVE numbered AS MATERIALIZED (
  SELECT *, row_number() OVER (PARTITION BY orderservice ORDER BY transaction_date) AS nth FROM order_days
), before_day(orderservice, nth, m, v) AS (
  SELECT orderservice, nth + 1, CAST(txn_count AS DOUBLE), CAST(0 AS DOUBLE) FROM numbered WHERE nth = 1
  UNION ALL
  SELECT b.orderservice, b.nth + 1, m + 0.1 * (txn_count - m), 0.9 * (v + 0.1 * (txn_count - m) * (txn_count - m))
  FROM before_day b JOIN numbered d ON d.orderservice IS NOT DISTINCT FROM b.orderservice AND d.nth = b.nth
)
SELECT d.orderservice, transaction_date, txn_count, m AS ewma_mean, sqrt(v) AS ewma_std,
       (txn_count - m) / nullif(sqrt(v), 0) AS z_score
FROM before_day b JOIN numbered d ON d.orderservice IS NOT DISTINCT FROM b.orderservice AND d.nth = b.nth
WHERE d.nth > 10 AND round(abs(z_score), 9) >= 3
