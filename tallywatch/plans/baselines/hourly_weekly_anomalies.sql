WITH periods AS (
  SELECT grain, orderservice, date_trunc(grain, transaction_timestamp) AS period_start, count(*) AS txn_count
  FROM dated_rows, unnest(['hour', 'week']) g(grain) GROUP BY ALL
)
SELECT *, avg(txn_count) OVER w AS mean_count, stddev_pop(txn_count) OVER w AS std_count,
       count(*) OVER w AS periods_observed,
       coalesce((txn_count - mean_count) / nullif(std_count, 0), 0) AS z_score
FROM periods WINDOW w AS (PARTITION BY grain, orderservice)
QUALIFY periods_observed >= 10 AND round(abs(z_score), 9) >= 3
