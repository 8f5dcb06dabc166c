WITH RECURSIVE uses AS MATERIALIZED (
  SELECT DISTINCT customer_id, card_token FROM service_transactions JOIN service_orders USING (orderservice)
), neighbours AS MATERIALIZED (
  SELECT DISTINCT a.customer_id, b.customer_id AS neighbour
  FROM uses a JOIN uses b USING (card_token) WHERE a.customer_id <> b.customer_id
), reached(customer_id, origin) AS (
  SELECT customer_id, customer_id FROM neighbours GROUP BY customer_id HAVING customer_id < min(neighbour)
  UNION
  SELECT neighbour, origin FROM reached JOIN neighbours USING (customer_id)
), flagged AS (
  SELECT customer_id, count(*) AS anomaly_days FROM anomalies JOIN service_orders USING (orderservice) GROUP BY ALL
)
SELECT customer_id, ring_id, count(*) OVER w AS ring_size,
       CAST(coalesce(sum(anomaly_days) OVER w, 0) AS BIGINT) AS ring_anomaly_days
FROM (SELECT customer_id, min(origin) AS ring_id FROM reached GROUP BY ALL) LEFT JOIN flagged USING (customer_id)
WINDOW w AS (PARTITION BY ring_id)
