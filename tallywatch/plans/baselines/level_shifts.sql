WITH RECURSIVE numbered AS MATERIALIZED (
  SELECT *, row_number() OVER (PARTITION BY orderservice ORDER BY transaction_date) AS nth FROM order_days
), stretches(orderservice, first_nth, last_nth, depth, shift_date, mean_before, mean_after) AS (
  SELECT orderservice, min(nth), max(nth), 0, CAST(NULL AS DATE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)
  FROM numbered GROUP BY orderservice
  UNION ALL
  SELECT orderservice, unnest([first_nth, nth]), unnest([nth - 1, last_nth]), depth + 1,
         transaction_date, left_mean, right_mean
  FROM (
    SELECT *, l * r / (l + r) * (left_mean - right_mean) ** 2 AS gain
    FROM (
      SELECT s.orderservice, first_nth, last_nth, depth, nth, transaction_date,
             nth - first_nth AS l, last_nth - nth + 1 AS r,
             avg(txn_count) OVER (w ORDER BY nth ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS left_mean,
             avg(txn_count) OVER (w ORDER BY nth DESC) AS right_mean,
             var_pop(txn_count) OVER w AS variance
      FROM stretches s JOIN numbered d
        ON d.orderservice IS NOT DISTINCT FROM s.orderservice AND nth BETWEEN first_nth AND last_nth
      WINDOW w AS (PARTITION BY s.orderservice, first_nth)
    )
    WHERE l >= 7 AND r >= 7
    QUALIFY row_number() OVER (PARTITION BY orderservice, first_nth ORDER BY round(gain, 8) DESC, nth) = 1
  )
  WHERE round(gain - 12 * variance, 8) > 0
)
SELECT DISTINCT orderservice, shift_date, depth, mean_before, mean_after FROM stretches WHERE depth > 0
