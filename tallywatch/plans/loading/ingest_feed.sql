WITH accepted AS (
  SELECT * EXCLUDE (reason) FROM feed_messages WHERE reason IS NULL
  QUALIFY message_id = min(message_id) OVER (PARTITION BY transaction_id)
)
SELECT m.message_id,
       coalesce(m.reason, CASE WHEN a.message_id IS NULL THEN 'duplicate' ELSE 'accepted' END) AS outcome,
       a.transaction_id, a.orderservice, a.transaction_timestamp, a.amount
FROM feed_messages m LEFT JOIN accepted a ON a.message_id = m.message_id
