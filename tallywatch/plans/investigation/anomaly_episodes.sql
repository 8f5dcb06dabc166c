WITH marked AS (
  SELECT *, if(z_score > 0, 'spike', 'dip') AS direction,
         coalesce(lag(transaction_date) OVER w = transaction_date - 1 AND lag(z_score) OVER w * z_score > 0, false)
           AS continues
  FROM anomalies WINDOW w AS (PARTITION BY orderservice ORDER BY transaction_date)
), numbered AS (
  SELECT *, count(*) FILTER (NOT continues) OVER (PARTITION BY orderservice ORDER BY transaction_date) AS episode
  FROM marked
)
SELECT orderservice, min(transaction_date) AS start_date, max(transaction_date) AS end_date, direction,
       count(*) AS episode_days, CAST(sum(txn_count) AS BIGINT) AS txn_count,
       arg_max(z_score, abs(z_score)) AS peak_z
FROM numbered GROUP BY orderservice, direction, episode
