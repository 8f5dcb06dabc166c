WITH roles AS (
  SELECT unnest(['technician', 'card', 'customer']) AS actor_kind,
         unnest([CAST(technician_id AS VARCHAR), card_token, CAST(customer_id AS VARCHAR)]) AS actor,
         transaction_date, orderservice
  FROM dated_rows LEFT JOIN service_orders USING (orderservice)
), actor_days AS (
  SELECT actor_kind, actor, transaction_date, count(*) AS txn_count, count(DISTINCT orderservice) AS order_count
  FROM roles WHERE actor IS NOT NULL GROUP BY ALL
)
SELECT *, count(*) OVER w AS days_observed,
       coalesce((txn_count - avg(txn_count) OVER w) / nullif(stddev_pop(txn_count) OVER w, 0), 0) AS z_score
FROM actor_days WINDOW w AS (PARTITION BY actor_kind, actor)
QUALIFY days_observed >= 10 AND round(z_score, 9) >= 3
