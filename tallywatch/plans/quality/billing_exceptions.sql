WITH kept AS (
  SELECT transaction_id, orderservice, transaction_timestamp, amount, refund_of FROM all_rows
  QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY ingested_at DESC, transaction_timestamp, orderservice, amount, refund_of
  ) = 1
), refunds AS (
  SELECT r.*, c.transaction_id AS charge_id,
         sum(abs(coalesce(r.amount, 0))) OVER (
           PARTITION BY r.refund_of ORDER BY r.transaction_timestamp, r.transaction_id
         ) - c.amount AS excess
  FROM kept r LEFT JOIN (FROM kept WHERE refund_of IS NULL) c ON c.transaction_id = r.refund_of
  WHERE r.refund_of IS NOT NULL
), findings AS (
  SELECT transaction_id, 'over_refund' AS finding, excess FROM refunds WHERE excess > 0
  UNION ALL SELECT transaction_id, 'orphan_refund', NULL FROM refunds WHERE charge_id IS NULL
  UNION ALL SELECT transaction_id, 'unknown_order', NULL
  FROM kept ANTI JOIN service_orders USING (orderservice) WHERE orderservice IS NOT NULL
  UNION ALL SELECT transaction_id, 'outside_order', NULL
  FROM kept JOIN service_orders USING (orderservice)
  WHERE transaction_timestamp < opened_at OR transaction_timestamp > closed_at
)
SELECT transaction_id, finding, orderservice, transaction_timestamp, amount,
       CAST(excess AS DECIMAL(22,2)) AS excess_amount
FROM findings JOIN kept USING (transaction_id)
