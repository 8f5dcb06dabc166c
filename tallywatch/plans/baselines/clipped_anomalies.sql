WITH RECURSIVE passes AS (
  SELECT 1 AS round_no, * EXCLUDE (flagged_txns) FROM judged_days
  UNION ALL
  SELECT *, avg(txn_count) OVER w AS mean_count, stddev_pop(txn_count) OVER w AS std_count,
         count(*) OVER w AS days_observed,
         coalesce((txn_count - mean_count) / nullif(std_count, 0), 0) AS z_score,
         days_observed >= 10 AND round(abs(z_score), 9) >= 3
  FROM (SELECT round_no + 1, orderservice, transaction_date, txn_count FROM passes
        QUALIFY NOT flagged AND bool_or(flagged) OVER (PARTITION BY orderservice))
  WINDOW w AS (PARTITION BY orderservice)
)
SELECT orderservice, transaction_date, round_no, txn_count, mean_count, std_count, days_observed, z_score
FROM passes WHERE flagged
