WITH scoped AS (
  SELECT r.*, d.*
  FROM report_requests r JOIN order_days d
    ON transaction_date BETWEEN coalesce(start_date, transaction_date) AND coalesce(end_date, transaction_date)
  WHERE EXISTS (SELECT 1 FROM watchlists l WHERE l.list_name = r.list_name AND l.orderservice = d.orderservice)
     OR NOT EXISTS (SELECT 1 FROM watchlists l WHERE l.list_name = r.list_name)
), judged AS (
  SELECT request_id, txn_count,
         coalesce((txn_count - avg(txn_count) OVER w) / nullif(stddev_pop(txn_count) OVER w, 0), 0) AS z,
         round(abs(z), 9) >= coalesce(z_threshold, 3) AND count(*) OVER w >= coalesce(min_days, 10)
           AND txn_count >= coalesce(min_txn_count, 1) AS flagged,
         CASE WHEN flagged AND orderservice IS NOT NULL THEN txn_count END AS flagged_txns
  FROM scoped WINDOW w AS (PARTITION BY request_id, orderservice)
)
SELECT request_id, CAST(coalesce(sum(txn_count), 0) AS BIGINT) AS total_txns,
       count(*) FILTER (flagged) AS anomaly_days,
       CAST(coalesce(sum(flagged_txns), 0) AS BIGINT) AS anomaly_txns,
       coalesce(anomaly_txns / nullif(total_txns, 0), 0) AS anomaly_share
FROM report_requests LEFT JOIN judged USING (request_id) GROUP BY request_id
