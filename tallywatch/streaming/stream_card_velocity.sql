WITH uses AS (
  SELECT DISTINCT card_token, transaction_id, transaction_timestamp FROM dated_rows WHERE card_token IS NOT NULL
)
SELECT card_token, time_bucket(INTERVAL 15 MINUTES, transaction_timestamp) - to_minutes(back) AS window_start,
       count(*) AS use_count, min(transaction_timestamp) AS first_use, max(transaction_timestamp) AS last_use
FROM uses, unnest([0, 15, 30, 45]) b(back) GROUP BY ALL HAVING count(*) >= 5
