WITH RECURSIVE links AS (
  SELECT orderservice, parent_order FROM service_orders
  WHERE parent_order IN (SELECT orderservice FROM service_orders)
), ancestry(orderservice, ancestor) AS (
  SELECT * FROM links
  UNION
  SELECT a.orderservice, l.parent_order FROM ancestry a JOIN links l ON l.orderservice = a.ancestor
), origins AS (
  SELECT orderservice, min(ancestor) AS origin FROM ancestry
  WHERE ancestor NOT IN (SELECT orderservice FROM links)
     OR ancestor IN (SELECT orderservice FROM ancestry WHERE orderservice = ancestor)
  GROUP BY orderservice
), family_days AS (
  SELECT coalesce(origin, orderservice) AS family_id, transaction_date, count(*) AS txn_count,
         count(DISTINCT orderservice) AS order_count
  FROM dated_rows LEFT JOIN origins USING (orderservice) WHERE orderservice IS NOT NULL GROUP BY ALL
)
SELECT *, count(*) OVER w AS days_observed,
       coalesce((txn_count - avg(txn_count) OVER w) / nullif(stddev_pop(txn_count) OVER w, 0), 0) AS z_score
FROM family_days WINDOW w AS (PARTITION BY family_id)
QUALIFY days_observed >= 10 AND round(abs(z_score), 9) >= 3
