WITH latest AS (
  SELECT *, case_date AS transaction_date FROM case_reviews
  QUALIFY review_id = max(review_id) OVER (PARTITION BY orderservice, case_date)
), cases AS (
  SELECT orderservice, transaction_date, review_id, verdict, count(*) AS txn_count,
         count(*) FILTER (review_id IS NULL OR ingested_at > reviewed_at) AS unseen_txns,
         CAST(coalesce(sum(amount), 0) AS DECIMAL(22,2)) AS total_amount
  FROM anomalies JOIN dated_rows USING (orderservice, transaction_date)
  LEFT JOIN latest USING (orderservice, transaction_date)
  GROUP BY ALL
), judged AS (
  SELECT *, CASE WHEN review_id IS NULL THEN 'new'
                 WHEN coalesce(verdict, '') NOT IN ('fraud', 'legitimate') THEN 'undecided'
                 WHEN unseen_txns > 0 THEN 'reopened' END AS status
  FROM cases
)
SELECT orderservice, transaction_date, workshop_id,
       row_number() OVER (
         PARTITION BY workshop_id ORDER BY total_amount DESC, orderservice, transaction_date
       ) AS queue_rank,
       status, review_id, txn_count, unseen_txns, total_amount
FROM judged LEFT JOIN service_orders USING (orderservice) WHERE status IS NOT NULL
