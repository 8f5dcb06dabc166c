WITH compared AS (
  SELECT l.transaction_id, count(f.transaction_id) AS fact_rows,
         min(l.transaction_date) AS legacy_date, min(f.transaction_date) AS fact_date,
         min(l.amount) AS legacy_amount, min(f.amount) AS fact_amount
  FROM legacy_rows l LEFT JOIN all_rows f ON f.transaction_id = l.transaction_id
  WHERE l.transaction_id IS NOT NULL GROUP BY ALL
)
SELECT transaction_id,
       CASE WHEN fact_rows = 0 THEN 'missing' WHEN legacy_date IS DISTINCT FROM fact_date THEN 'day_differs'
            WHEN legacy_amount IS DISTINCT FROM fact_amount THEN 'amount_differs' END AS finding,
       legacy_date, fact_date, legacy_amount, fact_amount
FROM compared WHERE finding IS NOT NULL
