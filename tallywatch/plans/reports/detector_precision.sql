WITH cases AS (
  SELECT orderservice, case_date AS transaction_date, verdict FROM case_reviews
  QUALIFY review_id = max(review_id) OVER (PARTITION BY orderservice, case_date)
), judged AS (
  SELECT CAST(halves / 2 AS DECIMAL(2,1)) AS z_threshold, verdict,
         coalesce(days_observed >= 10 AND round(abs(z_score), 9) >= z_threshold, false) AS flagged
  FROM range(2, 11) z(halves) LEFT JOIN cases ON true LEFT JOIN scored_days USING (orderservice, transaction_date)
)
SELECT z_threshold,
       count(*) FILTER (flagged AND verdict = 'fraud') AS true_pos,
       count(*) FILTER (flagged AND verdict = 'legitimate') AS false_pos,
       count(*) FILTER (NOT flagged AND verdict = 'fraud') AS false_neg,
       count(*) FILTER (NOT flagged AND verdict = 'legitimate') AS true_neg,
       true_pos / nullif(true_pos + false_pos, 0) AS precision_rate,
       true_pos / nullif(true_pos + false_neg, 0) AS recall_rate
FROM judged GROUP BY z_threshold
