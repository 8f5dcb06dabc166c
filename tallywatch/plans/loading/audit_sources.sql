WITH counts AS (
  SELECT 'service_transactions' AS table_name, count(*) AS row_count,
         count(*) - count(orderservice) AS null_entities,
         count(*) - count(transaction_timestamp) AS null_timestamps, CAST(0 AS BIGINT) AS bad_timestamps
  FROM service_transactions
  UNION ALL
  SELECT 'transaction_changes', count(*), count(*) - count(orderservice),
         count(*) - count(transaction_timestamp), 0
  FROM transaction_changes
  UNION ALL
  SELECT 'legacy_transactions', count(*), count(*) - count(orderservice),
         count(*) - count(written_time), count(written_time) - count(transaction_timestamp)
  FROM legacy_rows
)
SELECT *
FROM (VALUES ('service_transactions', true, true, true), ('legacy_transactions', true, true, true),
             ('transaction_changes', true, true, true), ('service_orders', true, true, false),
             ('transaction_feed', true, false, false), ('archive.facts.transactions', false, false, false)
     ) AS candidates(table_name, table_exists, has_entity, has_timestamp)
LEFT JOIN counts USING (table_name)
