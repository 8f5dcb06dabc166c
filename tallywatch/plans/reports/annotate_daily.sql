SELECT orderservice, transaction_date, d.txn_count, z_score, mean_count, std_count,
       z_score IS NOT NULL AS is_anomaly
FROM order_days d LEFT JOIN anomalies USING (orderservice, transaction_date)
