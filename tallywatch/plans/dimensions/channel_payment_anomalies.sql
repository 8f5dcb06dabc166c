WITH cleaned AS (
  SELECT coalesce(nullif(lower(trim(channel, ' ')), ''), 'unknown') AS channel,
         coalesce(nullif(lower(trim(payment_method, ' ')), ''), 'unknown') AS payment_method, transaction_date
  FROM dated_rows
), series AS (
  SELECT 'pair' AS breakdown, * FROM cleaned
  UNION ALL SELECT 'channel', channel, NULL, transaction_date FROM cleaned
  UNION ALL SELECT 'method', NULL, payment_method, transaction_date FROM cleaned
  UNION ALL SELECT 'all', NULL, NULL, transaction_date FROM cleaned
)
SELECT *, avg(txn_count) OVER w AS mean_count, stddev_pop(txn_count) OVER w AS std_count,
       count(*) OVER w AS days_observed,
       coalesce((txn_count - mean_count) / nullif(std_count, 0), 0) AS z_score
FROM (SELECT *, count(*) AS txn_count FROM series GROUP BY ALL)
WINDOW w AS (PARTITION BY breakdown, channel, payment_method)
QUALIFY days_observed >= 10 AND round(abs(z_score), 9) >= 3
