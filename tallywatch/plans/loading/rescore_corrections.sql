WITH versions AS (
  SELECT 'before' AS version, orderservice, transaction_date FROM dated_rows
  UNION ALL
  SELECT 'after', orderservice, transaction_date FROM dated_rows ANTI JOIN transaction_changes USING (transaction_id)
  UNION ALL
  SELECT 'after', orderservice, CAST(transaction_timestamp AS DATE) FROM transaction_changes
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY change_id DESC) = 1 AND change_kind <> 'delete'
), scored AS (
  SELECT *, coalesce((txn_count - avg(txn_count) OVER w) / nullif(stddev_pop(txn_count) OVER w, 0), 0) AS z,
         count(*) OVER w >= 10 AND round(abs(z), 9) >= 3 AS flagged
  FROM (SELECT *, count(*) AS txn_count FROM versions WHERE transaction_date IS NOT NULL GROUP BY ALL)
  WINDOW w AS (PARTITION BY version, orderservice)
)
SELECT orderservice, transaction_date,
       CASE WHEN bool_or(flagged AND version = 'after') THEN 'raised' ELSE 'cleared' END AS effect,
       coalesce(max(txn_count) FILTER (version = 'before'), 0) AS count_before,
       coalesce(max(txn_count) FILTER (version = 'after'), 0) AS count_after,
       max(z) FILTER (version = 'before') AS z_before, max(z) FILTER (version = 'after') AS z_after
FROM scored GROUP BY orderservice, transaction_date HAVING count(*) FILTER (flagged) = 1
