WITH totals AS (
  SELECT orderservice, transaction_date, count(*) AS txn_count, CAST(sum(amount) AS DECIMAL(22,2)) AS total_amount,
         CAST(100 * sum(amount) AS HUGEINT) AS cents
  FROM dated_rows WHERE amount IS NOT NULL GROUP BY ALL
)
SELECT * EXCLUDE (cents), avg(total_amount) OVER w AS mean_amount, stddev_pop(cents) OVER w / 100 AS std_amount,
       count(*) OVER w AS days_observed,
       coalesce((total_amount - mean_amount) / nullif(std_amount, 0), 0) AS z_score
FROM totals WINDOW w AS (PARTITION BY orderservice)
-- One mistyped amount brings a score closer to 3 than rounding can tell, so compare whole numbers.
QUALIFY days_observed >= 10
  AND (days_observed * cents - sum(cents) OVER w) * (days_observed * cents - sum(cents) OVER w)
      >= greatest(1, 9 * (days_observed * sum(cents * cents) OVER w - sum(cents) OVER w * sum(cents) OVER w))
