SELECT (SELECT count(*) FROM dated_rows) AS total_txns,
       (SELECT count(*) FROM anomalies) AS anomaly_days,
       count(*) AS anomaly_txns,
       coalesce(count(*) / nullif((SELECT count(*) FROM dated_rows), 0), 0) AS anomaly_share
FROM dated_rows JOIN anomalies USING (orderservice, transaction_date)
