SELECT transaction_id, orderservice, transaction_timestamp, amount, CAST(NULL AS BIGINT) AS change_id
FROM service_transactions ANTI JOIN transaction_changes USING (transaction_id)
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC,
  transaction_timestamp NULLS LAST, orderservice NULLS LAST, amount NULLS LAST) = 1
UNION ALL
SELECT transaction_id, orderservice, transaction_timestamp, amount, change_id
FROM transaction_changes
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY change_id DESC) = 1 AND change_kind <> 'delete'
