WITH centred AS (
  SELECT *, CAST(median(txn_count) OVER w AS DOUBLE) AS median_count
  FROM order_days WINDOW w AS (PARTITION BY orderservice) QUALIFY count(*) OVER w >= 10
)
SELECT *, median(abs(txn_count - median_count)) OVER w AS mad,
       coalesce(0.6745 * (txn_count - median_count) / nullif(mad, 0),
                (txn_count - median_count) / nullif(1.253314 * avg(abs(txn_count - median_count)) OVER w, 0),
                0) AS robust_z
FROM centred WINDOW w AS (PARTITION BY orderservice)
QUALIFY round(abs(robust_z), 9) >= 3.5
