WITH marked AS (
  SELECT *, transaction_timestamp > lag(transaction_timestamp) OVER w + INTERVAL 10 MINUTES AS after_gap
  FROM dated_rows WHERE orderservice IS NOT NULL
  WINDOW w AS (PARTITION BY orderservice ORDER BY transaction_timestamp)
), numbered AS (
  SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY orderservice ORDER BY transaction_timestamp) AS burst
  FROM marked
)
SELECT orderservice, min(transaction_timestamp) AS burst_start, max(transaction_timestamp) AS burst_end,
       count(*) AS txn_count, CAST(coalesce(sum(amount), 0) AS DECIMAL(22,2)) AS total_amount
FROM numbered GROUP BY orderservice, burst HAVING count(*) >= 6
