WITH frozen AS (
  SELECT orderservice, avg(txn_count) AS mean_count, stddev_pop(txn_count) AS std_count,
         CAST(ceil(round(mean_count + 3 * std_count, 9)) AS BIGINT) AS trigger_count
  FROM order_days WHERE transaction_date < DATE '2024-05-01'
  GROUP BY orderservice HAVING count(*) >= 10 AND std_count > 0
)
SELECT orderservice, transaction_date, trigger_count, txn_count, mean_count, std_count,
       (txn_count - mean_count) / std_count AS z_score
FROM order_days JOIN frozen USING (orderservice)
WHERE transaction_date >= DATE '2024-05-01' AND txn_count >= trigger_count
