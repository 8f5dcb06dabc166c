WITH RECURSIVE flagged AS MATERIALIZED (
  SELECT * FROM anomalies WHERE orderservice IS NOT NULL
), alerts(orderservice, transaction_date) AS (
  SELECT orderservice, min(transaction_date) FROM flagged GROUP BY orderservice
  UNION ALL
  SELECT orderservice, min(f.transaction_date) FROM alerts a JOIN flagged f USING (orderservice)
  WHERE f.transaction_date > a.transaction_date + 7 GROUP BY orderservice
)
SELECT orderservice, transaction_date, workshop_id, txn_count, z_score,
       (SELECT count(*) FROM flagged f WHERE f.orderservice = a.orderservice
           AND f.transaction_date - a.transaction_date BETWEEN 1 AND 7) AS suppressed
FROM alerts a JOIN flagged USING (orderservice, transaction_date) LEFT JOIN service_orders USING (orderservice)
