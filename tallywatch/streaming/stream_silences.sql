WITH gaps AS (
  SELECT orderservice, transaction_date AS last_active, lead(transaction_date) OVER w AS resumed_on,
         CAST(coalesce(resumed_on - 1, max(transaction_date) OVER ()) - transaction_date AS INT) AS silent_days
  FROM order_days WINDOW w AS (PARTITION BY orderservice ORDER BY transaction_date)
  QUALIFY row_number() OVER w >= 10 AND silent_days >= 7
)
SELECT gaps.* FROM gaps LEFT JOIN service_orders USING (orderservice)
WHERE orderservice IS NOT NULL AND (closed_at IS NULL OR CAST(closed_at AS DATE) > last_active + 7)
