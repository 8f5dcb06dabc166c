WITH lagged AS (
  SELECT orderservice, transaction_date,
         CAST(greatest(CAST(ingested_at AS DATE) - transaction_date, 0) AS INT) AS lag
  FROM dated_rows
), ranked AS (
  SELECT *, 100 * count(*) OVER (w ORDER BY lag) >= 99 * count(*) OVER w AS settled
  FROM lagged WINDOW w AS (PARTITION BY transaction_date)
)
SELECT transaction_date, count(*) AS txn_count, count(*) FILTER (lag > 0) AS late_txns,
       count(DISTINCT orderservice) FILTER (lag > 0) AS late_orders,
       min(lag) FILTER (settled) AS days_to_99, max(lag) AS max_lag_days
FROM ranked GROUP BY transaction_date
