WITH arrivals AS (
  SELECT orderservice, CASE WHEN max(ingested_at) < TIMESTAMP '2024-05-01' THEN 1
                            WHEN max(ingested_at) < TIMESTAMP '2024-06-24' THEN 2 ELSE 3 END AS last_load
  FROM dated_rows GROUP BY orderservice
)
SELECT d.orderservice, CAST(sum(txn_count) AS BIGINT) AS total_txns, days_observed, mean_count, std_count,
       count(*) FILTER (flagged) AS anomaly_days, last_load
FROM judged_days d JOIN arrivals a ON a.orderservice IS NOT DISTINCT FROM d.orderservice GROUP BY ALL
