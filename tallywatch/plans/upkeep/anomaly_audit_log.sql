WITH runs(run, cutoff) AS (
  VALUES (1, TIMESTAMP '2024-04-01'), (2, TIMESTAMP '2024-05-01'), (3, TIMESTAMP '2024-06-01'),
         (4, TIMESTAMP 'infinity')
), raised AS (
  SELECT *, coalesce((txn_count - avg(txn_count) OVER w) / nullif(stddev_pop(txn_count) OVER w, 0), 0) AS z
  FROM (SELECT run, orderservice, transaction_date, count(*) AS txn_count
        FROM runs JOIN dated_rows ON ingested_at < cutoff GROUP BY ALL)
  WINDOW w AS (PARTITION BY run, orderservice)
  QUALIFY count(*) OVER w >= 10 AND round(abs(z), 9) >= 3
)
SELECT orderservice, transaction_date, min(run) AS first_run, max(run) AS last_run,
       CAST(count(*) AS INT) AS runs_flagged, arg_max(txn_count, run) AS txn_count, arg_max(z, run) AS z_score,
       if(max(run) = 4, 'open', 'cleared') AS status
FROM raised GROUP BY orderservice, transaction_date
