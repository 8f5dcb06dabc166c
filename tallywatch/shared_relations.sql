-- Relations that the statements beside the jobs build on.
WITH all_rows AS (
  SELECT *, CAST(transaction_timestamp AS DATE) AS transaction_date FROM service_transactions
), dated_rows AS (
  SELECT * FROM all_rows WHERE transaction_date IS NOT NULL
), order_days AS (
  SELECT orderservice, transaction_date, count(*) AS txn_count FROM dated_rows GROUP BY ALL
), scored_days AS (
  SELECT *, avg(txn_count) OVER w AS mean_count, stddev_pop(txn_count) OVER w AS std_count,
         count(*) OVER w AS days_observed,
         coalesce((txn_count - mean_count) / nullif(std_count, 0), 0) AS z_score
  FROM order_days WINDOW w AS (PARTITION BY orderservice)
), judged_days AS (
  -- Rounding keeps the scores that are exactly on the threshold.
  SELECT *, days_observed >= 10 AND round(abs(z_score), 9) >= 3 AS flagged,
         CASE WHEN flagged AND orderservice IS NOT NULL THEN txn_count ELSE 0 END AS flagged_txns
  FROM scored_days
), anomalies AS (
  SELECT * EXCLUDE (flagged, flagged_txns) FROM judged_days WHERE flagged
), feed_fields AS (
  SELECT message_id,
         CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS doc,
         CASE WHEN json_type(doc, '$.transaction_id') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(doc ->> '$.transaction_id' AS BIGINT) END AS transaction_id,
         CASE WHEN json_type(doc, '$.orderservice') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(doc ->> '$.orderservice' AS BIGINT) END AS orderservice,
         CASE WHEN json_type(doc, '$.transaction_timestamp') = 'VARCHAR'
              THEN doc ->> '$.transaction_timestamp' END AS written_time,
         CASE WHEN json_type(doc, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN TRY_CAST(doc ->> '$.amount' AS DECIMAL(12,2)) END AS amount
  FROM transaction_feed
), valid_times AS (
  SELECT written_time,
         regexp_extract(trim(written_time, ' '), '[+-]\d\d:\d\d$') AS utc_offset,
         TRY_CAST(regexp_replace(trim(written_time, ' '), '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
           - to_hours(coalesce(TRY_CAST(utc_offset[1:3] AS INT), 0))
           - to_minutes(coalesce(TRY_CAST(utc_offset[1] || utc_offset[5:6] AS INT), 0)) AS utc_time
  FROM (SELECT written_time FROM feed_fields UNION SELECT transaction_timestamp FROM legacy_transactions)
  WHERE trim(written_time, ' ') NOT LIKE '0000%' AND regexp_full_match(written_time,
    ' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?)? *')
), legacy_rows AS (
  SELECT l.* REPLACE (utc_time AS transaction_timestamp), CAST(utc_time AS DATE) AS transaction_date,
         l.transaction_timestamp AS written_time
  FROM legacy_transactions l LEFT JOIN valid_times v ON l.transaction_timestamp = v.written_time
), feed_messages AS (
  SELECT message_id, transaction_id, orderservice, utc_time AS transaction_timestamp, amount,
         CASE WHEN doc IS NULL THEN 'malformed'
              WHEN transaction_id IS NULL OR orderservice IS NULL THEN 'bad_id'
              WHEN utc_time IS NULL THEN 'bad_time' END AS reason
  FROM feed_fields LEFT JOIN valid_times USING (written_time)
)
