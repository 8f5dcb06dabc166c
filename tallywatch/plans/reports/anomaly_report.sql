SELECT min(transaction_date) AS min_date, max(transaction_date) AS max_date,
       CAST(coalesce(sum(txn_count), 0) AS BIGINT) AS total_txns,
       count(*) FILTER (flagged) AS anomaly_days,
       CAST(coalesce(sum(flagged_txns), 0) AS BIGINT) AS anomaly_txns,
       coalesce(anomaly_txns / nullif(total_txns, 0), 0) AS anomaly_share
FROM judged_days
