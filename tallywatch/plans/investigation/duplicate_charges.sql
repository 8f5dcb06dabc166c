WITH charges AS (
  SELECT DISTINCT transaction_id, orderservice, card_token, amount, transaction_timestamp
  FROM dated_rows WHERE orderservice IS NOT NULL AND card_token IS NOT NULL AND amount > 0
)
SELECT *, lag(transaction_id) OVER w AS previous_id,
       epoch_us(transaction_timestamp) - epoch_us(lag(transaction_timestamp) OVER w) AS gap_micros
FROM charges
WINDOW w AS (PARTITION BY orderservice, card_token, amount ORDER BY transaction_timestamp, transaction_id)
QUALIFY previous_id <> transaction_id AND gap_micros <= 600000000
