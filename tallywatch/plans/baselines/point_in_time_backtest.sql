WITH replayed AS (
  SELECT *, count(*) OVER w AS days_then,
         coalesce((txn_count - avg(txn_count) OVER w) / nullif(stddev_pop(txn_count) OVER w, 0), 0) AS z_then,
         days_then >= 10 AND round(abs(z_then), 9) >= 3 AS flagged_then
  FROM judged_days WINDOW w AS (PARTITION BY orderservice ORDER BY transaction_date)
)
SELECT orderservice, transaction_date, txn_count, days_then, z_then, days_observed AS days_now, z_score AS z_now,
       CASE WHEN flagged AND flagged_then THEN 'both' WHEN flagged THEN 'now_only' ELSE 'then_only' END AS outcome
FROM replayed WHERE flagged OR flagged_then
