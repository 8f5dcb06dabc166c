SELECT DISTINCT c.transaction_id AS charge_id, r.transaction_id AS refund_id, c.orderservice,
       c.transaction_timestamp AS charged_at, r.transaction_timestamp AS refunded_at,
       c.amount AS charge_amount, r.amount AS refund_amount
FROM dated_rows c JOIN dated_rows r ON r.refund_of = c.transaction_id
WHERE c.refund_of IS NULL AND refunded_at BETWEEN charged_at AND charged_at + INTERVAL 24 HOURS
