SELECT CASE grouping(district, workshop_id) WHEN 0 THEN 'workshop' WHEN 1 THEN 'district' ELSE 'all' END AS tier,
       district, workshop_id,
       CAST(coalesce(sum(txn_count), 0) AS BIGINT) AS total_txns,
       count(*) FILTER (flagged) AS anomaly_days,
       CAST(coalesce(sum(flagged_txns), 0) AS BIGINT) AS anomaly_txns,
       coalesce(anomaly_txns / nullif(total_txns, 0), 0) AS anomaly_share
FROM judged_days LEFT JOIN service_orders USING (orderservice) LEFT JOIN workshops USING (workshop_id)
GROUP BY ROLLUP (district, workshop_id)
