WITH strongest AS (
  SELECT * FROM anomalies
  QUALIFY row_number() OVER (PARTITION BY orderservice ORDER BY round(abs(z_score), 9) DESC, transaction_date) = 1
), lines AS (
  SELECT orderservice, transaction_date, z_score, row_number() OVER w AS line_no,
         transaction_id, transaction_timestamp, amount
  FROM dated_rows JOIN strongest USING (orderservice, transaction_date)
  WINDOW w AS (PARTITION BY orderservice ORDER BY transaction_timestamp, transaction_id, amount NULLS FIRST)
)
SELECT *, epoch_us(transaction_timestamp) - epoch_us(lag(transaction_timestamp) OVER w) AS gap_micros,
       CAST(sum(coalesce(amount, 0)) OVER w AS DECIMAL(22,2)) AS running_amount
FROM lines WINDOW w AS (PARTITION BY orderservice ORDER BY line_no)
