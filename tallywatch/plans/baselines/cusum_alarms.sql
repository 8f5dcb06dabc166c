WITH RECURSIVE numbered AS MATERIALIZED (
  SELECT *, row_number() OVER (PARTITION BY orderservice ORDER BY transaction_date) AS nth
  FROM scored_days WHERE days_observed >= 10
), sums(orderservice, nth, transaction_date, up, down) AS (
  SELECT orderservice, nth - 1, transaction_date, CAST(0 AS DOUBLE), CAST(0 AS DOUBLE) FROM numbered WHERE nth = 1
  UNION ALL
  SELECT d.orderservice, d.nth, d.transaction_date,
         greatest(0, if(round(greatest(up, down), 9) > 5, 0, up) + z_score - 0.5),
         greatest(0, if(round(greatest(up, down), 9) > 5, 0, down) - z_score - 0.5)
  FROM sums s JOIN numbered d ON d.orderservice IS NOT DISTINCT FROM s.orderservice AND d.nth = s.nth + 1
)
SELECT orderservice, transaction_date, if(up > down, 'up', 'down') AS direction, greatest(up, down) AS cusum
FROM sums WHERE round(cusum, 9) > 5
